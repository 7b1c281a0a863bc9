SELECT report_date, count(*) AS n_rows,
       coalesce(sum(total_purchase_amt), 0)::BIGINT AS daily_purchase,
       coalesce(sum(total_redeem_amt), 0)::BIGINT AS daily_redeem
FROM dated GROUP BY ALL
