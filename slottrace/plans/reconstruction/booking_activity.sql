-- uses: statuses
SELECT id, test, appointment, grab, previous_grab, action FROM statuses WHERE action IS NOT NULL
