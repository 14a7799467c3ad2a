-- Per series, the last new open window met among the slots of peak 1, of peak 2 and of both.
-- uses: peak_slots
SELECT histogram, id, test, arg_max(open_window_days, met_at) AS days
FROM (
    SELECT histogram, id, test, open_window_days, min(appointment) AS met_at
    FROM (SELECT *, unnest([if(peak = 1, 'first', 'second'), 'both']) AS histogram FROM peak_slots)
    GROUP BY ALL
)
GROUP BY ALL
