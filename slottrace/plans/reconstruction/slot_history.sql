-- uses: statuses
SELECT id, test, appointment, grab, status FROM statuses
