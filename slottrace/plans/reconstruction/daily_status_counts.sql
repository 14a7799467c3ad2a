-- uses: statuses
SELECT id, test, timezone('Europe/London', timezone('UTC', appointment))::DATE AS appointment_day,
       count(*) FILTER (status = 'booked') AS booked,
       count(*) FILTER (status = 'available') AS available,
       (100 * booked // count(*))::INT AS rate
FROM statuses
WHERE is_final
GROUP BY id, test, appointment_day
