-- uses: file_sightings
SELECT id, test, appointment, max(grab) AS last_grab,
       arg_max(if(listed, 'available', 'booked'), grab) AS final_status
FROM (SELECT DISTINCT id, test, appointment FROM file_sightings)
JOIN (SELECT DISTINCT id, test, grab FROM file_sightings) USING (id, test)
LEFT JOIN (SELECT *, true AS listed FROM file_sightings) USING (id, test, appointment, grab)
WHERE grab <= appointment AND appointment <= (SELECT max(grab) FROM file_sightings)
GROUP BY id, test, appointment
