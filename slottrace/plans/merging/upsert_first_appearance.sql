-- uses: sightings, file_sightings
SELECT id, test, appointment, min(grab) FILTER (is_stored) AS stored_first_appearance,
       min(grab) AS first_appearance,
       CASE WHEN stored_first_appearance IS NULL THEN 'inserted'
            WHEN first_appearance < stored_first_appearance THEN 'updated'
            ELSE 'unchanged' END AS change
FROM (SELECT *, true AS is_stored FROM sightings UNION ALL SELECT *, false FROM file_sightings)
GROUP BY id, test, appointment
