-- uses: cards
SELECT center_id, version::INT AS version, min(grab) AS valid_from,
       lead(min(grab)) OVER (PARTITION BY center_id ORDER BY version) AS valid_to,
       count(*) AS grabs, unnest(card)
FROM (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY center_id ORDER BY grab) AS version
    FROM (
        SELECT *, card IS DISTINCT FROM lag(card) OVER (PARTITION BY center_id ORDER BY grab)
                      AS is_new
        FROM (
            SELECT center_id, grab,
                   struct_pack(center_name, center_web, center_latitude, center_longitude,
                               center_address, center_appointments_url) AS card
            FROM cards
            QUALIFY row_number() OVER (
                PARTITION BY center_id, grab
                ORDER BY center_name NULLS FIRST, center_web NULLS FIRST,
                         center_latitude NULLS FIRST, center_longitude NULLS FIRST,
                         center_address NULLS FIRST, center_appointments_url NULLS FIRST) = 1
        )
    )
)
GROUP BY center_id, version, card
