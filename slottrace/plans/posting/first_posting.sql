-- uses: sightings
SELECT id, test, appointment::DATE AS appointment_date, min(grab) AS first_posting
FROM sightings
GROUP BY ALL
