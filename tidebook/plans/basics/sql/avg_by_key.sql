SELECT city, avg(balance) AS average_balance FROM profiled GROUP BY ALL
