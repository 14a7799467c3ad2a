-- uses: waits, cards
SELECT id, test, center_name, grab AS as_of, open_slots, next_appointment
FROM waits
LEFT JOIN (
    SELECT center_id AS id, first(center_name ORDER BY grab DESC, center_name) AS center_name
    FROM cards
    WHERE center_name IS NOT NULL
    GROUP BY center_id
) USING (id)
QUALIFY grab = max(grab) OVER (PARTITION BY id, test)
