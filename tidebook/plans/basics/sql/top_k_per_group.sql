SELECT city, user_id, sum(total_purchase_amt + total_redeem_amt)::BIGINT AS flow_total,
       (dense_rank() OVER (PARTITION BY city ORDER BY flow_total DESC NULLS LAST))::INT AS user_rank
FROM profiled GROUP BY city, user_id QUALIFY user_rank <= 3
