-- uses: all_statuses
SELECT id, test, appointment, grab, status FROM all_statuses
