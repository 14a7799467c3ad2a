-- uses: peak_slots
SELECT id, count(*) AS tests, list_sort(list_distinct(flatten(list(dates)))) AS appointment_dates,
       count(DISTINCT dates) = 1 AS together
FROM (
    SELECT id, list_sort(list(DISTINCT appointment_date)) AS dates
    FROM peak_slots
    WHERE peak = 1 AND appointment_date <> first_appearance_date
    GROUP BY id, test
)
GROUP BY id
