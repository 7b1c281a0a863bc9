WITH days AS (
    SELECT city, DATE '2013-07-01' + unnest(range(457))::INT AS report_date
    FROM (SELECT DISTINCT city FROM city_series SEMI JOIN history_days USING (report_date))
),
gapless AS (
    SELECT d.*, coalesce(s.purchase, 0) AS purchase, coalesce(s.redeem, 0) AS redeem
    FROM days d
    LEFT JOIN city_series s ON s.city IS NOT DISTINCT FROM d.city AND s.report_date = d.report_date
)
SELECT *, avg(purchase - redeem) OVER (w ROWS 6 PRECEDING) AS net_mean_7,
       (sum(purchase - redeem) OVER w)::BIGINT AS net_to_date
FROM gapless WINDOW w AS (PARTITION BY city ORDER BY report_date)
