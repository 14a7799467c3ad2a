-- uses: slots
SELECT * EXCLUDE (last_appearance) FROM slots
