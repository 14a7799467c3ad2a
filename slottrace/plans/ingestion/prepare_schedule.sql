-- uses: usable_rows
SELECT DISTINCT id, test, age_group, appointment, grab, appointment_local,
       timezone('Europe/London', timezone('UTC', grab)) AS grab_local, dst_flag
FROM usable_rows
