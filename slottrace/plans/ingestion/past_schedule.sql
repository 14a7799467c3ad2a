-- uses: past_sightings
SELECT * FROM past_sightings
