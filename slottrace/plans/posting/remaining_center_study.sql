-- uses: slots, peak_slots
SELECT id, test, first_appearance, count(*) AS slots,
       min(appointment_date) AS first_date, max(appointment_date) AS last_date,
       min(open_window_days) AS min_window, max(open_window_days) AS max_window
FROM slots ANTI JOIN peak_slots USING (id)
GROUP BY id, test, first_appearance
