SELECT column_name, data_type, (SELECT count(*) FROM appointments) AS row_count,
       count(value) AS non_null, count(DISTINCT value) AS distinct_values
FROM (VALUES ('appointment_timestamp', 'string'), ('center_age_group', 'string'),
             ('center_id', 'bigint'), ('test_type', 'string'), ('grab_timestamp', 'string'))
    AS listed (column_name, data_type)
LEFT JOIN (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM appointments)
    ON COLUMNS(*) INTO NAME column_name VALUE value
) USING (column_name)
GROUP BY column_name, data_type
