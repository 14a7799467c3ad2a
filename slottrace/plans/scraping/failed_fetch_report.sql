SELECT page_kind, run_id, url, count(*) AS attempts,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS failures,
       last(status_code ORDER BY fetch_id) FILTER (status_code IS DISTINCT FROM 200)
           AS last_failed_status,
       failures < attempts AS recovered
FROM (
    SELECT 'listing' AS page_kind, run_id, url, fetch_id, status_code FROM listing_pages
    UNION ALL SELECT 'center', run_id, url, fetch_id, status_code FROM center_pages
    UNION ALL SELECT 'slot', run_id, url, fetch_id, status_code FROM slot_pages
)
GROUP BY page_kind, run_id, url
HAVING failures > 0
