-- uses: all_statuses
SELECT id, test, appointment, grab, previous_grab, action FROM all_statuses WHERE action IS NOT NULL
