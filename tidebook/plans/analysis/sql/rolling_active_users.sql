WITH windows AS (
    SELECT h.report_date, r.user_id, count(DISTINCT r.report_date) AS n_days
    FROM history_days h
    LEFT JOIN user_records r ON r.report_date BETWEEN h.report_date - 29 AND h.report_date
    GROUP BY ALL
)
SELECT report_date, count(user_id) AS n_users, count(*) FILTER (n_days >= 5) AS active_users
FROM windows GROUP BY ALL
