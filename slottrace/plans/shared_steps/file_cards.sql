-- The records of the center files.
-- uses: file_lines
SELECT file_path,
       nullif(fields[list_position(header, 'grab timestamp')], '') AS grab_timestamp,
       nullif(fields[list_position(header, 'center age group')], '') AS center_age_group,
       try_cast(regexp_extract(fields[list_position(header, 'center id')], '^[+-]?\d+$') AS BIGINT)
           AS center_id,
       nullif(fields[list_position(header, 'center name')], '') AS center_name,
       nullif(fields[list_position(header, 'center web')], '') AS center_web,
       try_cast(regexp_extract(fields[list_position(header, 'center latitude')], '^[-+.\deE]+$')
           AS DOUBLE) AS center_latitude,
       try_cast(regexp_extract(fields[list_position(header, 'center longitude')], '^[-+.\deE]+$')
           AS DOUBLE) AS center_longitude,
       nullif(fields[list_position(header, 'center address')], '') AS center_address,
       nullif(fields[list_position(header, 'center appointments url')], '')
           AS center_appointments_url
FROM file_lines
WHERE contains(file_name, 'centers') AND line_no > 1 AND len(fields) = len(header)
  AND list_has_all(header, [
      'grab timestamp', 'center age group', 'center id', 'center name', 'center web',
      'center latitude', 'center longitude', 'center address', 'center appointments url'])
