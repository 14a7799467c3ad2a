-- The master's usable rows, typed. Of a doubled wall time, the earlier instant is taken.
-- uses: master_times
SELECT center_id AS id, test_type AS test, center_age_group AS age_group,
       slot.appointment, run.time AS grab, slot.time AS appointment_local, slot.dst_flag
FROM appointments
JOIN (
    SELECT text, time,
           timezone('UTC', timezone('Europe/London', time)) AS latest,
           CASE WHEN timezone('Europe/London', timezone('UTC', latest)) <> time THEN 'gap'
                WHEN timezone('Europe/London', timezone('UTC', latest - INTERVAL 1 HOUR)) = time
                THEN 'fold' ELSE 'ok' END AS dst_flag,
           if(dst_flag = 'fold', latest - INTERVAL 1 HOUR, latest) AS appointment
    FROM master_times
) slot ON slot.text = appointment_timestamp
JOIN master_times run ON run.text = grab_timestamp
WHERE center_id IS NOT NULL AND test_type IS NOT NULL
