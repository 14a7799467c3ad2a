-- uses: sightings
SELECT grab, row_number() OVER (ORDER BY grab) AS run_no,
       lag(grab) OVER (ORDER BY grab) AS previous_grab,
       date_diff('minute', previous_grab, grab) AS gap_minutes,
       count(*) AS sightings, count(DISTINCT id) AS centers
FROM sightings
GROUP BY grab
