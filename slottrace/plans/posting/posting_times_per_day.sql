-- uses: slots
SELECT posting_times, count(*) AS center_days
FROM (
    SELECT count(DISTINCT first_appearance) AS posting_times
    FROM slots
    GROUP BY id, test, appointment_date
)
GROUP BY posting_times
