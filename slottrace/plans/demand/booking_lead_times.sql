-- uses: true_events
SELECT *, sum(events) OVER (PARTITION BY test, action ORDER BY lead_days)
              / sum(events) OVER (PARTITION BY test, action) AS cumulative_share
FROM (
    SELECT test, action, (date_diff('minute', grab, appointment) // 1440)::INT AS lead_days,
           count(*) AS events
    FROM true_events
    GROUP BY ALL
)
