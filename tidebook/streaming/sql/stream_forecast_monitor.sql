SELECT a.city, a.report_date, a.purchase, a.redeem,
       trunc(avg(t.purchase))::BIGINT AS purchase_forecast,
       trunc(avg(t.redeem))::BIGINT AS redeem_forecast,
       a.purchase - purchase_forecast AS purchase_error, a.redeem - redeem_forecast AS redeem_error
FROM city_series a LEFT JOIN city_series t
    ON t.city IS NOT DISTINCT FROM a.city AND dayofweek(t.report_date) = dayofweek(a.report_date)
   AND t.report_date BETWEEN '2014-07-01' AND '2014-08-31'
WHERE a.report_date BETWEEN '2014-09-01' AND '2014-09-30'
GROUP BY 1, 2, 3, 4
