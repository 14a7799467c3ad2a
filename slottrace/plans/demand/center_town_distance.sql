-- uses: distances
SELECT * FROM distances
