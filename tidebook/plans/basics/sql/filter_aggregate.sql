SELECT user_id, date_trunc('month', report_date)::DATE AS month_start,
       count(DISTINCT report_date)::INT AS active_days
FROM user_records GROUP BY ALL HAVING active_days >= 5
