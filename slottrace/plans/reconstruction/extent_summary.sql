-- uses: statuses
SELECT feature, row_count, first_grab, last_grab,
       grab_minutes // 1440 || ' days ' || grab_minutes % 1440 // 60 || ' hours '
           || grab_minutes % 60 || ' minutes' AS grab_span,
       first_appointment, last_appointment,
       slot_minutes // 1440 || ' days ' || slot_minutes % 1440 // 60 || ' hours '
           || slot_minutes % 60 || ' minutes' AS appointment_span
FROM (
    SELECT feature, count(grab) AS row_count, min(grab) AS first_grab, max(grab) AS last_grab,
           min(appointment) AS first_appointment, max(appointment) AS last_appointment,
           date_diff('minute', first_grab, last_grab) AS grab_minutes,
           date_diff('minute', first_appointment, last_appointment) AS slot_minutes
    FROM (SELECT unnest(['history', 'final_status', 'activity']) AS feature)
    LEFT JOIN (
        SELECT 'history' AS feature, grab, appointment FROM statuses
        UNION ALL SELECT 'final_status', grab, appointment FROM statuses WHERE is_final
        UNION ALL SELECT 'activity', grab, appointment FROM statuses WHERE action IS NOT NULL
    ) USING (feature)
    GROUP BY feature
)
