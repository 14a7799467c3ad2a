-- uses: prefiltered_statuses
SELECT * FROM prefiltered_statuses
