-- uses: slots, peak_slots, peak_windows
SELECT *
FROM (SELECT id, test, count(*) AS slots FROM slots GROUP BY ALL)
LEFT JOIN (
    SELECT id, test, max(open_window_days) FILTER (peak = 1) AS window_1,
           max(open_window_days) FILTER (peak = 2) AS window_2
    FROM peak_slots
    GROUP BY ALL
) USING (id, test)
LEFT JOIN (SELECT id, test, days AS window_both FROM peak_windows WHERE histogram = 'both')
    USING (id, test)
