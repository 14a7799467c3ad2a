-- uses: sightings, statuses
SELECT id, test,
       unnest(['history_available', 'history_booked', 'final_available', 'final_booked',
               'book', 'cancel']) AS series
FROM (SELECT DISTINCT id, test FROM sightings)
EXCEPT
SELECT id, test, unnest(['history_' || status, if(is_final, 'final_' || status, NULL), action])
FROM statuses
