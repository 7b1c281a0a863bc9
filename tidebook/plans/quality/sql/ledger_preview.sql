SELECT (row_number() OVER (
           ORDER BY report_date, user_id, balance, total_purchase_amt, total_redeem_amt))::INT AS row_no,
       report_date, user_id, balance, total_purchase_amt, total_redeem_amt
FROM dated QUALIFY row_no <= 10
