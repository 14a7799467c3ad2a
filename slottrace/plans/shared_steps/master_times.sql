-- The valid time texts of the master.
SELECT text, try_strptime(text, '%Y-%m-%d %H:%M') AS time
FROM (
    SELECT appointment_timestamp AS text FROM appointments
    UNION
    SELECT grab_timestamp FROM appointments
)
WHERE length(text) = 16 AND text >= '0001' AND strftime(time, '%Y-%m-%d %H:%M') = text
