SELECT column_name, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (value = 0) AS n_zero, count(*) FILTER (value < 0) AS n_negative,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM ledger UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    balance, prev_balance, total_purchase_amt, bank_purchase_amt, wallet_purchase_amt, income_amt,
    total_redeem_amt))
GROUP BY ALL
