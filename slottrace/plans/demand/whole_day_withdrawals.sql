-- uses: sightings, slots
SELECT * FROM (
    WITH days AS (
        SELECT id, test, appointment_date, grab, count(*) AS listed
        FROM sightings JOIN slots USING (id, test, appointment)
        GROUP BY ALL
    )
    SELECT id, test, appointment_date, grab, previous_grab, slots_lost,
           last_listed > grab AS returned
    FROM (
        SELECT *, lag(grab) OVER (PARTITION BY id, test ORDER BY grab) AS previous_grab
        FROM (SELECT DISTINCT id, test, grab FROM sightings)
    )
    JOIN (
        SELECT id, test, appointment_date, grab AS previous_grab, listed AS slots_lost,
               max(grab) OVER (PARTITION BY id, test, appointment_date) AS last_listed
        FROM days
    ) USING (id, test, previous_grab)
    ANTI JOIN days USING (id, test, appointment_date, grab)
    WHERE slots_lost >= 5
      AND appointment_date > timezone('Europe/London', timezone('UTC', grab))::DATE
)
