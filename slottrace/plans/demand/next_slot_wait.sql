-- uses: waits
SELECT * FROM waits
