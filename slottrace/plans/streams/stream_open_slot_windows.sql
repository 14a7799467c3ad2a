-- uses: sightings
SELECT id, test, time_bucket(INTERVAL 3 HOURS, grab) AS window_start,
       count(DISTINCT grab) AS runs, count(DISTINCT appointment) AS slots,
       count(*) / runs AS mean_open_slots
FROM sightings
GROUP BY id, test, window_start
