-- The full grid: every slot at every run of its series up to the appointment.
-- uses: sightings, slots
SELECT *, lag(grab) OVER slot AS previous_grab,
       lead(grab) OVER slot IS NULL AS is_final,
       CASE WHEN status <> lag(status) OVER slot
            THEN if(status = 'booked', 'book', 'cancel') END AS action
FROM (
    SELECT id, test, appointment, grab, first_appearance,
           if(listed, 'available', 'booked') AS status
    FROM slots
    JOIN (SELECT DISTINCT id, test, grab FROM sightings) USING (id, test)
    LEFT JOIN (SELECT *, true AS listed FROM sightings) USING (id, test, appointment, grab)
    WHERE grab <= appointment
)
WINDOW slot AS (PARTITION BY id, test, appointment ORDER BY grab)
