SELECT user_id, report_date, balance, total_purchase_amt, total_redeem_amt
FROM dated WHERE report_date = '2014-03-01'
