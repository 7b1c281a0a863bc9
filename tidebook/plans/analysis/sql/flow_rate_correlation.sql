WITH quoted AS (
    SELECT * FROM city_series LEFT JOIN yields USING (report_date) LEFT JOIN rates USING (report_date)
)
SELECT city, rate_name, count(rate) AS n_days,
       CASE WHEN n_days >= 3 AND count(DISTINCT rate) > 1
             AND count(DISTINCT purchase) FILTER (rate IS NOT NULL) > 1
            THEN corr(rate, purchase) END AS purchase_corr,
       CASE WHEN n_days >= 3 AND count(DISTINCT rate) > 1
             AND count(DISTINCT redeem) FILTER (rate IS NOT NULL) > 1
            THEN corr(rate, redeem) END AS redeem_corr
FROM quoted UNPIVOT INCLUDE NULLS (rate FOR rate_name IN (
    mfd_daily_yield, interest_o_n, interest_1_w, interest_2_w, interest_1_m, interest_3_m,
    interest_6_m, interest_9_m, interest_1_y))
GROUP BY city, rate_name
