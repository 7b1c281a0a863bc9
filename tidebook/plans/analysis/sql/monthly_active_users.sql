WITH users AS (
    SELECT date_trunc('month', report_date)::DATE AS month_start, city, user_id,
           count(DISTINCT report_date) AS n_days
    FROM user_records LEFT JOIN user_profiles USING (user_id) GROUP BY ALL
)
SELECT month_start, city, count(*) AS n_users, count(*) FILTER (n_days >= 5) AS active_users,
       sum(n_days)::BIGINT AS user_days
FROM users GROUP BY ALL
