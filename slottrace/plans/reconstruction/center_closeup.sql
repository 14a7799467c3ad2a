-- uses: sightings, past_sightings
SELECT id, test, appointment, grab, status,
       CASE WHEN status <> lag(status) OVER (PARTITION BY appointment ORDER BY grab)
            THEN if(status = 'booked', 'book', 'cancel') END AS action
FROM (
    WITH on_day AS (
        SELECT * FROM sightings
        WHERE appointment > TIMESTAMP '2024-10-24 23:00:00'
          AND appointment < TIMESTAMP '2024-10-25 23:00:00'
    ), chosen AS (
        SELECT * FROM past_sightings
        SEMI JOIN (
            SELECT id, test FROM on_day GROUP BY ALL ORDER BY count(*) DESC, id, test LIMIT 1
        ) USING (id, test)
    )
    SELECT id, test, appointment, grab, if(listed, 'available', 'booked') AS status
    FROM (SELECT DISTINCT id, test, appointment FROM on_day)
    JOIN (SELECT DISTINCT id, test, grab FROM chosen) USING (id, test)
    LEFT JOIN (SELECT *, true AS listed FROM chosen) USING (id, test, appointment, grab)
    WHERE grab <= appointment AND appointment <= (SELECT max(grab) FROM chosen)
)
