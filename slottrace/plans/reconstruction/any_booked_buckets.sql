-- uses: statuses
SELECT id, test, appointment, grab, status,
       max(status) OVER (PARTITION BY id, test, appointment, wall::DATE, hour(wall)) AS status_hour,
       max(status) OVER (PARTITION BY id, test, appointment, wall::DATE, hour(wall) // 3)
           AS status_3_hours,
       max(status) OVER (PARTITION BY id, test, appointment, wall::DATE) AS status_day
FROM (SELECT *, timezone('Europe/London', timezone('UTC', grab)) AS wall FROM statuses)
