-- uses: center_counts
SELECT histogram, bin::INT AS bin, lower_edge, upper_edge,
       count(*) FILTER (value >= lower_edge AND (value < upper_edge OR value = high AND bin = bins))
           AS centers
FROM (
    SELECT *, low + (bin - 1) * (high - low) / bins AS lower_edge,
           low + bin * (high - low) / bins AS upper_edge
    FROM (
        SELECT histogram, low::DOUBLE AS low, high::DOUBLE AS high, bins,
               unnest(generate_series(1, bins)) AS bin
        FROM (VALUES ('test_types', 0.5, 3.5, 9), ('records', 0, 1000000, 80))
            AS layouts (histogram, low, high, bins)
    )
)
LEFT JOIN (UNPIVOT center_counts ON test_types, records INTO NAME histogram VALUE value)
    USING (histogram)
GROUP BY ALL
