-- The records of the appointment files.
-- uses: file_lines
SELECT file_path,
       nullif(fields[list_position(header, 'appointment timestamp')], '') AS appointment_timestamp,
       nullif(fields[list_position(header, 'center age group')], '') AS center_age_group,
       try_cast(regexp_extract(fields[list_position(header, 'center id')], '^[+-]?\d+$') AS BIGINT)
           AS center_id,
       nullif(fields[list_position(header, 'test type')], '') AS test_type,
       nullif(fields[list_position(header, 'grab timestamp')], '') AS grab_timestamp
FROM file_lines
WHERE contains(file_name, 'appointments') AND line_no > 1 AND len(fields) = len(header)
  AND list_has_all(header, [
      'appointment timestamp', 'center age group', 'center id', 'test type', 'grab timestamp'])
