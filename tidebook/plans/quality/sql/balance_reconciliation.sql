WITH records AS (
    SELECT user_id, report_date, prev_balance, balance, total_purchase_amt, total_redeem_amt,
           min(loaded_at) AS first_loaded
    FROM user_records
    WHERE prev_balance + balance + total_purchase_amt + total_redeem_amt IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (first_loaded),
       balance - (prev_balance + total_purchase_amt - total_redeem_amt) AS flow_gap,
       prev_balance - lag(balance) OVER (
           PARTITION BY user_id
           ORDER BY report_date, first_loaded, prev_balance, balance, total_purchase_amt,
                    total_redeem_amt) AS carry_gap
FROM records QUALIFY flow_gap <> 0 OR carry_gap <> 0
