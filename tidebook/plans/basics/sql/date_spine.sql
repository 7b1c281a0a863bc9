SELECT report_date, count(loaded_at) AS n_rows
FROM history_days LEFT JOIN dated USING (report_date) GROUP BY ALL
