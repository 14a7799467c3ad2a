-- The grid of the past slots.
-- uses: sightings, all_statuses
SELECT * FROM all_statuses WHERE appointment <= (SELECT max(grab) FROM sightings)
