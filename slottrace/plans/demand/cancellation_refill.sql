-- uses: true_events
SELECT cancel.id, cancel.test, count(*) AS cancels, count(book.grab) AS refilled,
       avg(date_diff('minute', cancel.grab, book.grab)) AS mean_refill_minutes
FROM (SELECT * FROM true_events WHERE action = 'cancel') cancel
ASOF LEFT JOIN (SELECT * FROM true_events WHERE action = 'book') book
    ON cancel.id = book.id AND cancel.test = book.test AND cancel.appointment = book.appointment
   AND cancel.grab < book.grab
GROUP BY ALL
