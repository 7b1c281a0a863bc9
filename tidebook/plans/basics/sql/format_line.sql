SELECT concat(strftime(report_date, '%Y%m%d'), ' ', user_id, ' ', total_purchase_amt, ' ',
              total_redeem_amt) AS record_line
FROM dated
