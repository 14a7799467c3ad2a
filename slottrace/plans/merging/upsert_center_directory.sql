-- uses: cards, file_cards
SELECT * FROM (
    WITH ranked AS (
        SELECT center_id, grab, is_stored,
               struct_pack(center_name, center_web, center_latitude, center_longitude,
                           center_address, center_appointments_url) AS card,
               row_number() OVER (
                   PARTITION BY center_id
                   ORDER BY grab DESC, center_name NULLS FIRST, center_web NULLS FIRST,
                            center_latitude NULLS FIRST, center_longitude NULLS FIRST,
                            center_address NULLS FIRST, center_appointments_url NULLS FIRST
               ) AS place
        FROM (
            SELECT *, true AS is_stored FROM cards
            UNION ALL BY NAME
            SELECT *, try_strptime(grab_timestamp, '%Y-%m-%d %H:%M') AS grab, false AS is_stored
            FROM file_cards
            WHERE center_id IS NOT NULL AND strftime(grab, '%Y-%m-%d %H:%M') = grab_timestamp
        )
    )
    SELECT center_id, unnest(card), first_seen, last_seen,
           CASE WHEN stored_card IS NULL THEN 'inserted'
                WHEN stored_card IS DISTINCT FROM card THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM (
        SELECT center_id, min(grab) AS first_seen, max(grab) AS last_seen,
               arg_min(ranked.card, place) AS card,
               arg_min(ranked.card, place) FILTER (is_stored) AS stored_card
        FROM ranked
        GROUP BY center_id
    )
)
