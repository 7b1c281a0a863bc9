SELECT user_id, count(DISTINCT report_date) AS active_days FROM user_records GROUP BY ALL
