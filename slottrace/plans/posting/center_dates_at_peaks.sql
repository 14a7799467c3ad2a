-- uses: peak_slots
SELECT peak, id, first_appearance AS posting_time, count(*) AS slots,
       list_sort(list(DISTINCT appointment_date)) AS appointment_dates,
       (max(appointment_date) - first_appearance_date)::INT AS open_window_days
FROM peak_slots
GROUP BY peak, id, first_appearance, first_appearance_date
