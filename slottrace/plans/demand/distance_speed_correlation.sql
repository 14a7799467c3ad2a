-- uses: first_bookings, distances
SELECT test, count(*) AS centers,
       CASE WHEN count(DISTINCT distance_km) > 1 AND count(DISTINCT mean_hours) > 1
            THEN corr(distance_km, mean_hours) END AS correlation
FROM (
    SELECT id, test, avg(hours_online) AS mean_hours
    FROM first_bookings
    WHERE first_booking IS NOT NULL
    GROUP BY ALL
)
JOIN distances USING (id)
GROUP BY test
