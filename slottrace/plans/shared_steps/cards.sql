-- The center cards with an id and a valid time.
SELECT *, try_strptime(grab_timestamp, '%Y-%m-%d %H:%M') AS grab
FROM centers
WHERE center_id IS NOT NULL AND strftime(grab, '%Y-%m-%d %H:%M') = grab_timestamp
