-- uses: statuses
SELECT id, test, appointment, arg_max(status, grab) AS final_status,
       count(*) FILTER (action = 'book') AS books, count(*) FILTER (action = 'cancel') AS cancels,
       min(grab) FILTER (action IS NOT NULL) AS first_event_grab,
       arg_min(action, grab) FILTER (action IS NOT NULL) AS first_action
FROM statuses
GROUP BY id, test, appointment
