SELECT date_trunc('month', report_date)::DATE AS month_start, city, user_id,
       sum(abs(coalesce(total_purchase_amt, 0)) + abs(coalesce(total_redeem_amt, 0)))::BIGINT
           AS volume_estimate,
       (sum(volume_estimate) OVER (PARTITION BY month_start, city))::BIGINT AS city_volume
FROM profiled GROUP BY 1, 2, 3
QUALIFY city_volume > 0 AND volume_estimate::HUGEINT * 100 >= city_volume
