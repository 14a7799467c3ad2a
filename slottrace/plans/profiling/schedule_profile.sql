-- uses: usable_rows
SELECT column_name, data_type, count(is_row) AS row_count,
       count(value) AS non_null, count(DISTINCT value) AS distinct_values
FROM (VALUES ('id', 'bigint'), ('test', 'string'), ('age_group', 'string'),
             ('appointment', 'timestamp_ntz'), ('grab', 'timestamp_ntz'))
    AS listed (column_name, data_type)
LEFT JOIN (
    SELECT true AS is_row,
           unnest(['id', 'test', 'age_group', 'appointment', 'grab']) AS column_name,
           unnest([id::TEXT, test, age_group, appointment::TEXT, grab::TEXT]) AS value
    FROM (SELECT DISTINCT * FROM usable_rows)
) USING (column_name)
GROUP BY column_name, data_type
