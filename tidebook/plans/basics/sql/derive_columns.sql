SELECT user_id, report_date, balance, bought AS total_purchase_amt, sold AS total_redeem_amt,
       bought - sold AS net_flow, abs(bought) + abs(sold) AS volume
FROM (SELECT *, coalesce(total_purchase_amt, 0) AS bought, coalesce(total_redeem_amt, 0) AS sold
      FROM dated)
