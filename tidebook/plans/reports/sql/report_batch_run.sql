SELECT 'daily_flow' AS report, report_date, NULL::INT AS city, NULL::BIGINT AS user_id,
       coalesce(purchase, 0) AS amount, coalesce(redeem, 0) AS redeem, NULL::DOUBLE AS average_balance
FROM series
UNION ALL BY NAME
SELECT 'active_users' AS report, count(*) AS amount FROM (
    SELECT user_id FROM user_records WHERE report_date BETWEEN '2014-08-01' AND '2014-08-31'
    GROUP BY ALL HAVING count(DISTINCT report_date) >= 5
)
UNION ALL BY NAME
SELECT 'city_balance' AS report, city, avg(balance) AS average_balance
FROM profiled WHERE report_date = '2014-03-01' GROUP BY city
UNION ALL BY NAME
SELECT 'city_top_users' AS report, city, user_id,
       sum(total_purchase_amt + total_redeem_amt)::BIGINT AS amount
FROM profiled WHERE report_date BETWEEN '2014-08-01' AND '2014-08-31' GROUP BY city, user_id
QUALIFY dense_rank() OVER (PARTITION BY city ORDER BY amount DESC NULLS LAST) <= 3
