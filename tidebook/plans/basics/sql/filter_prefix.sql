SELECT user_id, report_date, balance, total_purchase_amt, total_redeem_amt
FROM ledger WHERE report_date LIKE '201408%'
