SELECT column_name, value, count(*) AS row_count, count(DISTINCT center_id) AS centers
FROM (UNPIVOT appointments ON center_age_group, test_type INTO NAME column_name VALUE value)
GROUP BY column_name, value
