-- uses: sightings, file_sightings
SELECT id, test, appointment, grab, if(count(*) = 2, 'matched', min(side)) AS origin
FROM (SELECT *, 'stored' AS side FROM sightings UNION ALL SELECT *, 'inserted' FROM file_sightings)
GROUP BY id, test, appointment, grab
