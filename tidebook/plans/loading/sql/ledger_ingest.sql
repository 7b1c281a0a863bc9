SELECT file_name, line_no, whole['user_id'] AS user_id, day AS report_date,
       whole['balance'] AS balance, whole['total_purchase_amt'] AS total_purchase_amt,
       whole['total_redeem_amt'] AS total_redeem_amt, field['memo'] AS memo
FROM checked_ledger_lines WHERE verdict = 'accepted'
