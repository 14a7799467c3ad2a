-- uses: sightings, slots
SELECT id, test, count(*) AS slots,
       count(*) FILTER (appointment <= (SELECT max(grab) FROM sightings)) AS past_slots
FROM slots
GROUP BY id, test
