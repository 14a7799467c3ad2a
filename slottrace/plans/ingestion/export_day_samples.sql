-- uses: usable_rows
SELECT subset, count(grab) AS row_count, count(DISTINCT id) AS centers,
       count(DISTINCT grab) AS runs, min(grab) AS first_grab, max(grab) AS last_grab
FROM (SELECT unnest(['one-day-one-test', 'one-day-two-centers']) AS subset)
LEFT JOIN (
    WITH on_day AS (SELECT * FROM usable_rows WHERE appointment_local::DATE = DATE '2024-10-25')
    SELECT 'one-day-one-test' AS subset, * FROM on_day
    SEMI JOIN (SELECT id, test FROM on_day GROUP BY ALL ORDER BY count(*) DESC, id, test LIMIT 1)
        USING (id, test)
    UNION ALL
    SELECT 'one-day-two-centers', * FROM on_day
    SEMI JOIN (SELECT id FROM on_day GROUP BY ALL ORDER BY count(*) DESC, id LIMIT 2) USING (id)
) USING (subset)
GROUP BY subset
