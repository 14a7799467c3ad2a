-- The slots that first appeared at peak 1 or 2.
-- uses: slots, posting_times
SELECT slots.*, position AS peak
FROM slots JOIN posting_times USING (first_appearance)
WHERE position IN (1, 2)
