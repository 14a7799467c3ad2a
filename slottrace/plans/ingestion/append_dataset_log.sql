-- uses: master_times
SELECT 'appointments' AS dataset, count(*) AS row_count,
       min(run.text) AS first_grab, max(run.text) AS last_grab,
       min(slot.text) AS first_appointment, max(slot.text) AS last_appointment
FROM appointments
LEFT JOIN master_times slot ON slot.text = appointment_timestamp
LEFT JOIN master_times run ON run.text = grab_timestamp
