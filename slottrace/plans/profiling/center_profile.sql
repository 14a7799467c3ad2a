-- uses: center_counts
SELECT *, row_number() OVER (ORDER BY test_types, id) AS order_by_tests,
       row_number() OVER (ORDER BY records, id) AS order_by_records,
       row_number() OVER (ORDER BY test_types, records, id) AS order_by_both
FROM center_counts
