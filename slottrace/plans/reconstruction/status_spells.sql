-- uses: all_statuses
SELECT id, test, appointment, min(grab) AS first_grab, max(grab) AS last_grab, status,
       count(*) AS grabs
FROM (
    SELECT *, count(action) OVER (PARTITION BY id, test, appointment ORDER BY grab) AS spell
    FROM all_statuses
)
GROUP BY id, test, appointment, spell, status
