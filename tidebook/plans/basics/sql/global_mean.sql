SELECT avg(purchase) AS mean_purchase, avg(redeem) AS mean_redeem FROM series
