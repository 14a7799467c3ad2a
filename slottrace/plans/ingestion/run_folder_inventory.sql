SELECT run_folder,
       CASE WHEN strftime(try_strptime(stamp, '%Y-%m-%d-%H-%M-%S'), '%Y-%m-%d-%H-%M-%S') = stamp
            THEN try_strptime(stamp, '%Y-%m-%d-%H-%M-%S') END AS run_time,
       count(*) AS files,
       count(*) FILTER (name LIKE '%.csv') AS csv_files,
       count(*) FILTER (name LIKE '%appointments%.csv') AS appointment_files,
       sum(if(name LIKE '%appointments%.csv', strlen(content), 0))::BIGINT AS appointment_bytes,
       CASE WHEN appointment_bytes > 1e9 THEN appointment_bytes // 1000000000 || 'GB'
            WHEN appointment_bytes > 1e6 THEN appointment_bytes // 1000000 || 'MB'
            WHEN appointment_bytes > 1e3 THEN appointment_bytes // 1000 || 'KB'
            ELSE appointment_bytes || 'B' END AS size_label
FROM (
    SELECT content, regexp_replace(file_path, '/[^/]*$', '') AS run_folder,
           split_part(file_path, '/', -1) AS name, split_part(file_path, '/', -2)[5:] AS stamp
    FROM run_files
    WHERE split_part(file_path, '/', -2) LIKE 'RUN-%'
)
GROUP BY run_folder, stamp
