-- uses: sightings
SELECT axis, freq, row_number() OVER (PARTITION BY axis, freq ORDER BY tick)::INT AS tick_no, tick,
       CASE WHEN hour(tick) > 0 THEN strftime(tick, '%H:%M')
            WHEN freq = 'H' THEN strftime(tick, '%a %d %H:%M')
            ELSE strftime(tick, '%a %d %b') END AS label
FROM (
    WITH bounds AS (
        SELECT axis,
               timezone('Europe/London', timezone('UTC', min(time) - INTERVAL 3 HOURS)) AS lo,
               timezone('Europe/London', timezone('UTC', max(time) + INTERVAL 3 HOURS)) AS hi,
               lo::DATE::TIMESTAMP AS first_day, hi::DATE::TIMESTAMP AS last_day
        FROM (
            SELECT 'appointment' AS axis, appointment AS time FROM sightings
            UNION ALL SELECT 'grab', grab FROM sightings
        )
        GROUP BY axis
    )
    SELECT axis, 'D' AS freq,
           unnest(generate_series(first_day, last_day, INTERVAL 12 HOURS)) AS tick
    FROM bounds
    UNION ALL
    SELECT axis, 'H',
           unnest(generate_series(time_bucket(INTERVAL 3 HOURS, lo), hi, INTERVAL 3 HOURS))
    FROM bounds
    UNION ALL
    SELECT axis, 'W', unnest([first_day, last_day] || [
        day FOR day IN generate_series(first_day, last_day, INTERVAL 1 DAY) IF isodow(day) = 1])
    FROM bounds
)
