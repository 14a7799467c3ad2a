-- Each center's latest real position and its nearest town.
-- uses: cards
SELECT id, here.latitude, here.longitude, town_id, town_name,
       2 * 6371 * asin(sqrt(least(1,
           sin(radians(towns.latitude - here.latitude) / 2) ** 2
           + cos(radians(here.latitude)) * cos(radians(towns.latitude))
             * sin(radians(towns.longitude - here.longitude) / 2) ** 2))) AS distance_km
FROM (
    SELECT center_id AS id, center_latitude AS latitude, center_longitude AS longitude
    FROM cards
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT (latitude = 54 AND longitude = -2.5)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY grab DESC, latitude DESC, longitude DESC) = 1
) here, towns
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_km, town_id) = 1
