-- The sightings in the appointment files.
-- uses: file_records
SELECT DISTINCT center_id AS id, test_type AS test,
       if(timezone('Europe/London', timezone('UTC', latest - INTERVAL 1 HOUR)) = wall,
          latest - INTERVAL 1 HOUR, latest) AS appointment,
       grab
FROM (
    SELECT *, try_strptime(appointment_timestamp, '%Y-%m-%d %H:%M') AS wall,
           try_strptime(grab_timestamp, '%Y-%m-%d %H:%M') AS grab,
           timezone('UTC', timezone('Europe/London', wall)) AS latest
    FROM file_records
)
WHERE center_id IS NOT NULL AND test_type IS NOT NULL
  AND strftime(wall, '%Y-%m-%d %H:%M') = appointment_timestamp
  AND strftime(grab, '%Y-%m-%d %H:%M') = grab_timestamp
