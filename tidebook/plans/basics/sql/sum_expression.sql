SELECT user_id, date_trunc('month', report_date)::DATE AS month_start,
       sum(total_purchase_amt + total_redeem_amt)::BIGINT AS flow_total
FROM user_records GROUP BY ALL
