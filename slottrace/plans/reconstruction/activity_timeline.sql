-- uses: statuses
SELECT id, test, bucket_start,
       count(*) FILTER (action = 'book') AS books, count(*) FILTER (action = 'cancel') AS cancels
FROM (SELECT DISTINCT id, test FROM statuses WHERE action IS NOT NULL)
CROSS JOIN (
    SELECT unnest(generate_series(time_bucket(INTERVAL 3 HOURS, lo), hi, INTERVAL 3 HOURS))
               AS bucket_start
    FROM (
        SELECT timezone('Europe/London', timezone('UTC', min(grab) - INTERVAL 3 HOURS)) AS lo,
               timezone('Europe/London', timezone('UTC', max(grab) + INTERVAL 3 HOURS)) AS hi
        FROM statuses
        WHERE action IS NOT NULL
    )
)
LEFT JOIN (
    SELECT *, time_bucket(INTERVAL 3 HOURS, timezone('Europe/London', timezone('UTC', grab)))
                  AS bucket_start
    FROM statuses
    WHERE action IS NOT NULL
) USING (id, test, bucket_start)
GROUP BY id, test, bucket_start
