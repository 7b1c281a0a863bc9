SELECT user_id, date_trunc('month', report_date)::DATE AS month_start,
       count(DISTINCT report_date)::INT AS active_days,
       coalesce(sum(total_purchase_amt), 0)::BIGINT AS purchase,
       coalesce(sum(total_redeem_amt), 0)::BIGINT AS redeem
FROM user_records GROUP BY ALL
