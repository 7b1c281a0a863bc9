WITH flows AS (
    SELECT date_trunc('month', report_date)::DATE AS month_start, city, count(*) AS n_rows,
           sum(coalesce(total_purchase_amt, 0) - coalesce(total_redeem_amt, 0))::BIGINT AS net_inflow
    FROM profiled GROUP BY ALL
)
SELECT *,
       (SELECT avg(mfd_daily_yield) FROM yields
        WHERE date_trunc('month', report_date) = month_start) AS mean_yield,
       (SELECT avg(interest_o_n) FROM rates
        WHERE date_trunc('month', report_date) = month_start) AS mean_overnight_rate
FROM flows
