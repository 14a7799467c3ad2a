-- uses: statuses
SELECT id, test, appointment, grab AS last_grab
FROM statuses
WHERE is_final AND status = 'available'
