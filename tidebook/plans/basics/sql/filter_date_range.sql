SELECT user_id, report_date, balance, total_purchase_amt, total_redeem_amt
FROM dated WHERE report_date BETWEEN '2014-07-01' AND '2014-08-31'
