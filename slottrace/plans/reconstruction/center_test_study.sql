-- uses: past_sightings
SELECT id, test, appointment, count(*) AS history_rows, max(grab) AS last_grab,
       arg_max(status, grab) AS final_status,
       min(grab) FILTER (changed) AS first_event_grab,
       arg_min(if(status = 'booked', 'book', 'cancel'), grab) FILTER (changed) AS first_action
FROM (
    WITH chosen AS (
        SELECT * FROM past_sightings
        SEMI JOIN (
            SELECT id, test FROM past_sightings GROUP BY ALL ORDER BY count(*) DESC, id, test LIMIT 1
        ) USING (id, test)
    )
    SELECT id, test, appointment, grab, if(listed, 'available', 'booked') AS status,
           status <> lag(status) OVER (PARTITION BY appointment ORDER BY grab) AS changed
    FROM (SELECT DISTINCT id, test, appointment FROM chosen)
    JOIN (SELECT DISTINCT id, test, grab FROM chosen) USING (id, test)
    LEFT JOIN (SELECT *, true AS listed FROM chosen) USING (id, test, appointment, grab)
    WHERE grab <= appointment AND appointment <= (SELECT max(grab) FROM chosen)
)
GROUP BY id, test, appointment
