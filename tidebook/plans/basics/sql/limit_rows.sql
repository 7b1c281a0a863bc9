SELECT user_id, sum(total_purchase_amt + total_redeem_amt)::BIGINT AS flow_total
FROM user_records GROUP BY ALL ORDER BY flow_total DESC NULLS LAST, user_id LIMIT 20
