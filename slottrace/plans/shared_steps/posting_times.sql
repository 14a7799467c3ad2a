-- The first-appearance times, ranked from 0 by their number of slots.
-- uses: slots
SELECT first_appearance, count(*) AS slots,
       (row_number() OVER (ORDER BY count(*) DESC, first_appearance) - 1)::INT AS position
FROM slots
GROUP BY first_appearance
