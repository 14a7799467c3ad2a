-- Every slot with its first booking, if any, and the last run up to its appointment.
-- uses: slots, all_statuses
SELECT id, test, appointment, first_appearance, first_booking, last_grab,
       date_diff('minute', first_appearance, first_booking) / 60 AS hours_online
FROM slots
LEFT JOIN (
    SELECT id, test, appointment, max(grab) AS last_grab,
           min(grab) FILTER (status = 'booked' AND grab > first_appearance) AS first_booking
    FROM all_statuses
    GROUP BY ALL
) USING (id, test, appointment)
