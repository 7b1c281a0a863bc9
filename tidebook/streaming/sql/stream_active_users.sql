SELECT date_trunc('month', report_date)::DATE AS month_start, user_id
FROM user_records GROUP BY ALL HAVING count(DISTINCT report_date) >= 5
