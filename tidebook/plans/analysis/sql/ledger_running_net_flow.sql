SELECT user_id, report_date,
       coalesce(total_purchase_amt, 0) - coalesce(total_redeem_amt, 0) AS net_flow,
       (sum(net_flow) OVER (PARTITION BY user_id ORDER BY report_date, loaded_at))::BIGINT AS net_to_date
FROM user_records
