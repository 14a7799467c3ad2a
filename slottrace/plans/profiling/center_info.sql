-- uses: usable_rows
SELECT DISTINCT id, age_group, test FROM usable_rows
