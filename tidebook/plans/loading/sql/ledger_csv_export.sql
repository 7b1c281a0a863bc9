SELECT report_date, user_id, balance, total_purchase_amt, total_redeem_amt, memo FROM dated
