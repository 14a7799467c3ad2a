-- uses: master_times
SELECT subset, count(grab) AS row_count, count(DISTINCT center_id) AS centers,
       count(DISTINCT grab) AS runs, min(grab) AS first_grab, max(grab) AS last_grab
FROM (VALUES ('24-hours', 1, false), ('one-week', 7, false), ('three-weeks', 21, false),
             ('one-week-two-centers', 7, true)) AS subsets (subset, days, only_busiest)
LEFT JOIN (
    SELECT *, dense_rank() OVER (ORDER BY week_rows DESC, center_id) <= 2 AS is_busiest
    FROM (
        SELECT *, count(*) FILTER (age < INTERVAL 7 DAYS) OVER (PARTITION BY center_id) AS week_rows
        FROM (
            SELECT center_id, time AS grab, time - min(time) OVER () AS age
            FROM appointments JOIN master_times ON text = grab_timestamp
            WHERE center_id IS NOT NULL
        )
    )
) ON age < to_days(days) AND (is_busiest OR NOT only_busiest)
GROUP BY subset
