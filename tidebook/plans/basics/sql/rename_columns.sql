SELECT user_id, report_date, balance, total_purchase_amt AS purchase, total_redeem_amt AS redeem
FROM dated
