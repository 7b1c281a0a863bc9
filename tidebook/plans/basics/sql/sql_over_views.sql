SELECT city, count(*) AS n_users, avg(peak_balance) AS mean_peak_balance
FROM (SELECT city, user_id, max(balance) AS peak_balance FROM profiled GROUP BY ALL) GROUP BY ALL
