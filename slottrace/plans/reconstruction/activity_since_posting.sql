-- uses: true_events
SELECT *, row_number() OVER (PARTITION BY id, test, appointment ORDER BY grab)::INT AS event_no
FROM true_events
