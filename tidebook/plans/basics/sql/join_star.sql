SELECT report_date, city, mfd_daily_yield, interest_o_n, count(*) AS n_rows,
       coalesce(sum(total_purchase_amt), 0)::BIGINT AS purchase,
       coalesce(sum(total_redeem_amt), 0)::BIGINT AS redeem
FROM joined GROUP BY ALL
