-- uses: sightings, file_sightings, statuses
SELECT id, test, appointment, grab, change, previous_grab, action
FROM (
    WITH merged AS (
        SELECT * FROM sightings UNION SELECT * FROM file_sightings
    ), new_events AS (
        SELECT id, test, appointment, grab, lag(grab) OVER slot AS previous_grab,
               if(listed, 'cancel', 'book') AS action
        FROM (SELECT DISTINCT id, test, appointment FROM merged)
        JOIN (SELECT DISTINCT id, test, grab FROM merged) USING (id, test)
        LEFT JOIN (SELECT *, true AS listed FROM merged) USING (id, test, appointment, grab)
        WHERE grab <= appointment AND appointment <= (SELECT max(grab) FROM merged)
        WINDOW slot AS (PARTITION BY id, test, appointment ORDER BY grab)
        QUALIFY previous_grab IS NOT NULL AND listed IS DISTINCT FROM lag(listed) OVER slot
    ), old_events AS (
        SELECT id, test, appointment, grab, previous_grab, action
        FROM statuses
        WHERE action IS NOT NULL
    )
    SELECT *, 'added' AS change FROM (FROM new_events EXCEPT FROM old_events)
    UNION ALL
    SELECT *, 'retracted' FROM (FROM old_events EXCEPT FROM new_events)
)
