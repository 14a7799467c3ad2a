-- uses: waits
SELECT id, count(*) AS waits, avg(wait_minutes) AS mean_minutes,
       median(wait_minutes::DOUBLE) AS median_minutes, max(wait_minutes) AS max_minutes,
       rank() OVER (ORDER BY median_minutes) AS wait_rank
FROM waits
WHERE wait_minutes IS NOT NULL
GROUP BY id
