-- uses: statuses
SELECT id, test, appointment, status AS final_status,
       (sum(points) OVER series // count(*) OVER series)::INT AS overall_rate,
       appointment_day, (sum(points) OVER same_day // count(*) OVER same_day)::INT AS daily_rate,
       appointment_hour, (sum(points) OVER same_hour // count(*) OVER same_hour)::INT AS hourly_rate
FROM (
    SELECT *, if(status = 'booked', 100, 0) AS points,
           date_trunc('hour', timezone('Europe/London', timezone('UTC', appointment)))
               AS appointment_hour,
           appointment_hour::DATE AS appointment_day
    FROM statuses
    WHERE is_final
)
WINDOW series AS (PARTITION BY id, test),
       same_day AS (PARTITION BY id, test, appointment_day),
       same_hour AS (PARTITION BY id, test, appointment_hour)
