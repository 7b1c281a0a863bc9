SELECT user_id, report_date, balance, total_purchase_amt, total_redeem_amt, city FROM profiled
