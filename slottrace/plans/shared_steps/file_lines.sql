-- The lines of the CSV files in run folders, split into fields, each with its file's header.
SELECT *, first(fields) OVER (PARTITION BY file_path ORDER BY line_no) AS header
FROM (
    SELECT *, [
        if(starts_with(field, '"'),
           replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
               || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
           field)
        FOR field IN regexp_extract_all(';' || line, ';((?:"(?:[^"]|"")*"?)?[^;]*)', 1)
    ] AS fields
    FROM (
        SELECT file_path, file_name, is_empty,
               unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT file_path, split_part(file_path, '/', -1) AS file_name,
                   content = '' AS is_empty, regexp_split_to_array(content, '\r?\n') AS lines
            FROM run_files
            WHERE split_part(file_path, '/', -2) LIKE 'RUN-%' AND file_path LIKE '%.csv'
        )
    )
)
