WITH months AS (
    SELECT user_id, date_trunc('month', report_date)::DATE AS month_start,
           count(DISTINCT report_date)::INT AS active_days,
           coalesce(sum(total_purchase_amt), 0)::BIGINT AS purchase,
           coalesce(sum(total_redeem_amt), 0)::BIGINT AS redeem
    FROM user_records GROUP BY ALL
)
SELECT m.*,
       arg_max(r.balance, (r.report_date, r.loaded_at, r.balance))
           FILTER (r.report_date < month_start) AS opening_balance,
       arg_max(r.balance, (r.report_date, r.loaded_at, r.balance)) AS closing_balance
FROM months m LEFT JOIN user_records r
    ON r.user_id = m.user_id AND r.balance IS NOT NULL AND r.report_date <= last_day(month_start)
GROUP BY ALL
