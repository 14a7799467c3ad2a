-- uses: first_bookings
SELECT *, product(1 - booked / at_risk) OVER (PARTITION BY test ORDER BY days_online) AS survival
FROM (
    SELECT test,
           (date_diff('minute', first_appearance, coalesce(first_booking, last_grab)) // 1440)::INT
               AS days_online,
           sum(count(*)) OVER (PARTITION BY test ORDER BY days_online DESC)::BIGINT AS at_risk,
           count(first_booking) AS booked
    FROM first_bookings
    WHERE first_appearance <= appointment
    GROUP BY test, days_online
)
