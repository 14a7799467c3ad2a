-- uses: statuses
SELECT id, test, appointment, grab AS last_grab, status AS final_status FROM statuses WHERE is_final
