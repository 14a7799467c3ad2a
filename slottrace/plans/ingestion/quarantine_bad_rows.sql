-- uses: master_times
SELECT appointments.*,
       CASE WHEN appointment_timestamp = 'appointment timestamp' THEN 'header_line'
            WHEN center_id IS NULL THEN 'no_center'
            WHEN test_type IS NULL THEN 'no_test'
            WHEN slot.time IS NULL THEN 'bad_appointment'
            WHEN run.time IS NULL THEN 'bad_grab' END AS reason
FROM appointments
LEFT JOIN master_times slot ON slot.text = appointment_timestamp
LEFT JOIN master_times run ON run.text = grab_timestamp
WHERE reason IS NOT NULL
