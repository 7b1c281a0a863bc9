WITH cohorts AS (
    SELECT user_id, date_trunc('month', min(report_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM user_records GROUP BY user_id
)
SELECT cohort_month, datediff('month', cohort_month, report_date)::INT AS months_since, cohort_size,
       count(DISTINCT user_id) AS n_users, n_users / cohort_size AS retention,
       coalesce(sum(total_purchase_amt), 0)::BIGINT AS purchase,
       coalesce(sum(total_redeem_amt), 0)::BIGINT AS redeem
FROM user_records JOIN cohorts USING (user_id) GROUP BY 1, 2, 3
