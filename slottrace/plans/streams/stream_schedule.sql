-- uses: sightings
SELECT *, timezone('Europe/London', timezone('UTC', appointment)) AS appointment_local
FROM sightings
