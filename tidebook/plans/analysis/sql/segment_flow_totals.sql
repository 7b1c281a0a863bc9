SELECT date_trunc('month', report_date)::DATE AS month_start,
       ['city,sex,constellation', 'city,sex', 'city,constellation', 'city', 'sex,constellation',
        'sex', 'constellation', 'all'][grouping(city, sex, constellation) + 1] AS grouped_by,
       city, sex, constellation, count(DISTINCT user_id) AS n_users,
       coalesce(sum(total_purchase_amt), 0)::BIGINT AS purchase,
       coalesce(sum(total_redeem_amt), 0)::BIGINT AS redeem
FROM profiled GROUP BY month_start, CUBE (city, sex, constellation)
