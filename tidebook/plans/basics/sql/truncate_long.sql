SELECT user_id, report_date,
       (coalesce(total_purchase_amt, 0) - coalesce(total_redeem_amt, 0)) / 100 AS net_major,
       trunc(net_major)::BIGINT AS net_whole
FROM dated
