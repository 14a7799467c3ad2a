-- Each slot with its first and last appearance and their London dates.
-- uses: sightings
SELECT id, test, appointment, min(grab) AS first_appearance, max(grab) AS last_appearance,
       timezone('Europe/London', timezone('UTC', appointment))::DATE AS appointment_date,
       timezone('Europe/London', timezone('UTC', min(grab)))::DATE AS first_appearance_date,
       (appointment_date - first_appearance_date)::INT AS open_window_days
FROM sightings
GROUP BY id, test, appointment
