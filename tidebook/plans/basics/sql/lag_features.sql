SELECT *, lag(purchase, 1) OVER w AS lag_1_purchase, lag(purchase, 7) OVER w AS lag_7_purchase,
       lag(redeem, 1) OVER w AS lag_1_redeem, lag(redeem, 7) OVER w AS lag_7_redeem
FROM series WINDOW w AS (ORDER BY report_date)
