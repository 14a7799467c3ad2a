-- The grid built from the sightings of past slots alone.
-- uses: past_sightings
SELECT id, test, appointment, grab, if(listed, 'available', 'booked') AS status
FROM (SELECT DISTINCT id, test, appointment FROM past_sightings)
JOIN (SELECT DISTINCT id, test, grab FROM past_sightings) USING (id, test)
LEFT JOIN (SELECT *, true AS listed FROM past_sightings) USING (id, test, appointment, grab)
WHERE grab <= appointment AND appointment <= (SELECT max(grab) FROM past_sightings)
