SELECT user_id, sum(total_purchase_amt)::BIGINT AS purchase, sum(total_redeem_amt)::BIGINT AS redeem
FROM user_records GROUP BY ALL
