WITH spans AS (
    SELECT city, balance, report_date AS held_from,
           lead(report_date, 1, DATE '9999-12-31') OVER (
               PARTITION BY user_id ORDER BY report_date, loaded_at, balance) AS replaced_on
    FROM profiled WHERE balance IS NOT NULL
)
SELECT report_date, city, count(*) AS n_users, sum(balance)::BIGINT AS total_balance,
       avg(balance) AS average_balance
FROM history_days JOIN spans ON report_date >= held_from AND report_date < replaced_on
GROUP BY ALL
