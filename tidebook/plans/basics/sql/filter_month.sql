SELECT user_id, report_date, balance, total_purchase_amt, total_redeem_amt
FROM dated WHERE year(report_date) = 2014 AND month(report_date) = 8
