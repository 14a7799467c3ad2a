-- uses: file_records
SELECT * EXCLUDE (file_path) FROM file_records
