-- uses: usable_rows
SELECT DISTINCT id, test, appointment_local, appointment, dst_flag,
       appointment::DATE <> appointment_local::DATE AS day_differs
FROM usable_rows
WHERE dst_flag <> 'ok' OR day_differs
