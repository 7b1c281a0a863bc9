SELECT date_trunc('month', d.day)::DATE AS month_start,
       CASE WHEN d.day IS NULL THEN 'bad_date'
            WHEN l.user_id IS NULL THEN 'no_user'
            WHEN p.user_id IS NULL THEN 'no_profile'
            WHEN y.report_date IS NULL THEN 'no_yield'
            WHEN r.report_date IS NULL THEN 'no_rates'
            WHEN sex IS NULL OR city IS NULL OR constellation IS NULL
              OR mfd_daily_yield + total_purchase_amt + total_redeem_amt + interest_o_n + interest_1_w
                 + interest_2_w + interest_1_m + interest_3_m + interest_6_m + interest_9_m
                 + interest_1_y IS NULL THEN 'missing_value'
            ELSE 'kept' END AS outcome,
       count(*) AS n_rows, coalesce(sum(total_purchase_amt), 0)::BIGINT AS purchase,
       coalesce(sum(total_redeem_amt), 0)::BIGINT AS redeem
FROM ledger l
LEFT JOIN real_dates d ON d.text = l.report_date
LEFT JOIN user_profiles p ON p.user_id = l.user_id
LEFT JOIN yields y ON y.report_date = d.day
LEFT JOIN rates r ON r.report_date = d.day
GROUP BY ALL
