SELECT city, count(*) AS n_users, sum(balance)::BIGINT AS total_balance, avg(balance) AS average_balance
FROM (
    SELECT city, balance FROM profiled WHERE balance IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY report_date DESC, loaded_at DESC, balance DESC) = 1
)
GROUP BY ALL
