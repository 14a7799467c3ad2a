-- Each slot at each run that saw it open.
-- uses: usable_rows
SELECT DISTINCT id, test, appointment, grab FROM usable_rows
