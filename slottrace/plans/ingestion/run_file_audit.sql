-- uses: file_lines
SELECT file_path,
       CASE WHEN is_empty THEN 'empty'
            WHEN len(lacking) > 0 THEN 'missing_columns'
            WHEN header[1] = '' THEN 'indexed'
            WHEN len(header) > 5 THEN 'extra_columns'
            WHEN header <> standard THEN 'reordered'
            ELSE 'standard' END AS verdict,
       lacking AS missing_columns, data_lines, ragged_lines
FROM (
    SELECT *,
           ['appointment timestamp', 'center age group', 'center id', 'test type', 'grab timestamp']
               AS standard,
           [name FOR name IN standard IF NOT list_contains(header, name)] AS lacking
    FROM (
        SELECT file_path, is_empty, header,
               count(*) FILTER (line_no > 1 AND line <> '') AS data_lines,
               count(*) FILTER (line <> '' AND len(fields) <> len(header)) AS ragged_lines
        FROM file_lines
        WHERE contains(file_name, 'appointments')
        GROUP BY ALL
    )
)
