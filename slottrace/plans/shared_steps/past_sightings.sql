-- The sightings of slots whose time has come.
-- uses: sightings
SELECT * FROM sightings WHERE appointment <= (SELECT max(grab) FROM sightings)
