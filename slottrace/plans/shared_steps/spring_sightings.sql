-- Each slot of the spring collection at each run that saw it open.
WITH times AS (
    SELECT text, try_strptime(text, '%Y-%m-%d %H:%M') AS time,
           timezone('UTC', timezone('Europe/London', time)) - INTERVAL 1 HOUR AS earlier,
           if(timezone('Europe/London', timezone('UTC', earlier)) = time,
              earlier, earlier + INTERVAL 1 HOUR) AS instant
    FROM (
        SELECT appointment_timestamp AS text FROM spring_appointments
        UNION
        SELECT grab_timestamp FROM spring_appointments
    )
    WHERE length(text) = 16 AND text >= '0001' AND strftime(time, '%Y-%m-%d %H:%M') = text
)
SELECT DISTINCT center_id AS id, test_type AS test, slot.instant AS appointment, run.time AS grab
FROM spring_appointments
JOIN times slot ON slot.text = appointment_timestamp
JOIN times run ON run.text = grab_timestamp
WHERE center_id IS NOT NULL AND test_type IS NOT NULL
