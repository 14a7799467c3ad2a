-- uses: first_bookings
SELECT id, count(*) AS slots, count(minutes) AS booked_slots,
       avg(minutes) / 60 AS mean_hours, median(minutes) / 60 AS median_hours
FROM (
    SELECT id, date_diff('minute', first_appearance, first_booking)::DOUBLE AS minutes
    FROM first_bookings
)
GROUP BY id
