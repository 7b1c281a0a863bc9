SELECT city, user_id, sum(total_purchase_amt + total_redeem_amt)::BIGINT AS flow_total
FROM profiled GROUP BY city, user_id
QUALIFY dense_rank() OVER (PARTITION BY city ORDER BY flow_total DESC NULLS LAST) <= 3
ORDER BY city NULLS FIRST, flow_total DESC NULLS LAST, user_id
