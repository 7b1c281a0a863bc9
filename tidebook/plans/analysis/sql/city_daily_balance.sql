SELECT report_date, city, count(balance) AS n_balances, avg(balance) AS average_balance
FROM profiled GROUP BY ALL
