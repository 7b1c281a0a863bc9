SELECT user_id, report_date, total_purchase_amt + total_redeem_amt AS gross_flow FROM dated
