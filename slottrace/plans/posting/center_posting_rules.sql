-- uses: slots
SELECT id, test, count(*) AS openings,
       first(days ORDER BY same_days DESC, days) AS usual_window,
       first(at_hour ORDER BY same_hour DESC, at_hour) AS usual_hour,
       max(same_days) / count(*) AS window_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY id, test, days) AS same_days,
           count(*) OVER (PARTITION BY id, test, at_hour) AS same_hour
    FROM (
        SELECT id, test, max(open_window_days) AS days,
               hour(timezone('Europe/London', timezone('UTC', min(first_appearance))))::INT
                   AS at_hour
        FROM slots
        GROUP BY id, test, appointment_date
        QUALIFY min(first_appearance) > min(min(first_appearance)) OVER (PARTITION BY id, test)
    )
)
GROUP BY id, test
