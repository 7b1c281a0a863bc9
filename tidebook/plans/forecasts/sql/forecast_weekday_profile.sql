SELECT h.report_date, trunc(avg(s.purchase))::BIGINT AS purchase, trunc(avg(s.redeem))::BIGINT AS redeem
FROM horizon_days h LEFT JOIN series s
    ON dayofweek(s.report_date) = dayofweek(h.report_date)
   AND s.report_date BETWEEN '2014-07-01' AND '2014-08-31'
GROUP BY h.report_date
