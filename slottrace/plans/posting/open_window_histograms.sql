-- uses: peak_windows
SELECT histogram, from_days::INT AS from_days,
       count(*) FILTER (days - from_days IN (0, 1) OR days = high AND from_days = high - 2)
           AS center_tests
FROM (
    SELECT *, unnest(range(0, high, 2)) AS from_days
    FROM (VALUES ('first', 160), ('second', 120), ('both', 160)) AS layouts (histogram, high)
)
LEFT JOIN peak_windows USING (histogram)
GROUP BY ALL
