-- uses: past_sightings, prefiltered_statuses
SELECT id, test, slots, count(status) AS history_rows,
       count(*) FILTER (is_final AND status = 'available') AS final_available,
       count(*) FILTER (is_final AND status = 'booked') AS final_booked,
       count(*) FILTER (earlier = 'available' AND status = 'booked') AS books,
       count(*) FILTER (earlier = 'booked' AND status = 'available') AS cancels
FROM (SELECT id, test, count(DISTINCT appointment) AS slots FROM past_sightings GROUP BY ALL)
LEFT JOIN (
    SELECT *, lag(status) OVER slot AS earlier, lead(status) OVER slot IS NULL AS is_final
    FROM prefiltered_statuses
    WINDOW slot AS (PARTITION BY id, test, appointment ORDER BY grab)
) USING (id, test)
GROUP BY id, test, slots
