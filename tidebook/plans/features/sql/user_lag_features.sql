WITH days AS (
    SELECT user_id, report_date, coalesce(sum(total_purchase_amt), 0)::BIGINT AS purchase,
           coalesce(sum(total_redeem_amt), 0)::BIGINT AS redeem
    FROM user_records GROUP BY ALL
)
SELECT *,
       coalesce(lag(purchase, 1) OVER w, trunc(avg(purchase) OVER u))::BIGINT AS lag_1_purchase,
       coalesce(lag(purchase, 7) OVER w, trunc(avg(purchase) OVER u))::BIGINT AS lag_7_purchase,
       coalesce(lag(redeem, 1) OVER w, trunc(avg(redeem) OVER u))::BIGINT AS lag_1_redeem,
       coalesce(lag(redeem, 7) OVER w, trunc(avg(redeem) OVER u))::BIGINT AS lag_7_redeem
FROM days WINDOW u AS (PARTITION BY user_id), w AS (PARTITION BY user_id ORDER BY report_date)
