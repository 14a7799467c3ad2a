-- uses: spring_sightings
SELECT id, test, runs.grab, previous_grab, next_grab, count(*) AS expected,
       count(*) FILTER (listed IS NULL) AS missing,
       min(appointment) FILTER (listed IS NULL) AS first_missing
FROM (
    SELECT *, lag(grab) OVER series AS previous_grab, lead(grab) OVER series AS next_grab
    FROM (SELECT DISTINCT id, test, grab FROM spring_sightings)
    WINDOW series AS (PARTITION BY id, test ORDER BY grab)
) runs
JOIN (SELECT id, test, appointment, grab AS previous_grab FROM spring_sightings)
    USING (id, test, previous_grab)
JOIN (SELECT id, test, appointment, grab AS next_grab FROM spring_sightings)
    USING (id, test, appointment, next_grab)
LEFT JOIN (SELECT *, true AS listed FROM spring_sightings) USING (id, test, appointment, grab)
GROUP BY id, test, runs.grab, previous_grab, next_grab
HAVING missing >= 5 AND 2 * missing >= expected
