-- The wait to the next open slot at each run of each series.
-- uses: sightings
SELECT id, test, grab,
       count(*) FILTER (appointment > grab) AS open_slots,
       min(appointment) FILTER (appointment > grab) AS next_appointment,
       date_diff('minute', grab, next_appointment) AS wait_minutes
FROM sightings
GROUP BY id, test, grab
