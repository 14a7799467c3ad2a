-- uses: center_counts
SELECT * FROM (
    SELECT id, 'several_age_groups' AS rule FROM center_counts WHERE len(age_groups) > 1
    UNION SELECT id, 'over_three_tests' FROM center_counts WHERE test_types > 3
    UNION SELECT id, 'no_card' FROM center_counts ANTI JOIN centers ON id = center_id
    UNION SELECT center_id, 'no_slots' FROM centers ANTI JOIN center_counts ON id = center_id
    UNION SELECT center_id, 'default_position' FROM centers
          WHERE center_latitude = 54 AND center_longitude = -2.5
    UNION SELECT center_id, 'bad_position' FROM centers
          WHERE (abs(center_latitude) <= 90 AND abs(center_longitude) <= 180) IS NOT TRUE
             OR isnan(center_latitude + center_longitude)
)
WHERE id IS NOT NULL
