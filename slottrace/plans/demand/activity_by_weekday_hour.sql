-- uses: true_events
SELECT (week_hour // 24 + 1)::INT AS weekday, (week_hour % 24)::INT AS hour,
       count(*) FILTER (action = 'book') AS books, count(*) FILTER (action = 'cancel') AS cancels
FROM range(168) AS week (week_hour)
LEFT JOIN (SELECT *, timezone('Europe/London', timezone('UTC', grab)) AS wall FROM true_events)
    ON week_hour = (isodow(wall) - 1) * 24 + hour(wall)
GROUP BY week_hour
