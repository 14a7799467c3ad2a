-- uses: slots, peak_slots
SELECT id, count(*) FILTER (peak = 1) AS slots_1, count(*) FILTER (peak = 2) AS slots_2,
       CASE WHEN slots_1 > 0 AND slots_2 > 0 THEN 'both'
            WHEN slots_1 > 0 THEN 'first'
            WHEN slots_2 > 0 THEN 'second'
            ELSE 'neither' END AS posting_class
FROM (SELECT DISTINCT id FROM slots)
LEFT JOIN peak_slots USING (id)
GROUP BY id
