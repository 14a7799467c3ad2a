-- What the master holds of each center, whatever the rows' times.
SELECT center_id AS id,
       list_sort(list_distinct(list(DISTINCT center_age_group))) AS age_groups,
       list_sort(list_distinct(list(DISTINCT test_type))) AS tests,
       count(DISTINCT test_type) AS test_types,
       count(test_type) AS records
FROM appointments
WHERE center_id IS NOT NULL
GROUP BY center_id
