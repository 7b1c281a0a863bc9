SELECT user_id, sum(total_purchase_amt + total_redeem_amt)::BIGINT AS flow_total, city,
       dense_rank() OVER (PARTITION BY city ORDER BY flow_total DESC NULLS LAST) AS user_rank
FROM profiled GROUP BY user_id, city
