WITH active AS (
    SELECT user_id, date_trunc('month', report_date)::DATE AS month
    FROM user_records GROUP BY ALL HAVING count(DISTINCT report_date) >= 5
),
states AS (
    SELECT h.report_date AS month_start, user_id, bool_or(month = h.report_date) AS is_active,
           bool_or(month = h.report_date - INTERVAL 1 MONTH) AS was_active,
           bool_or(month < h.report_date) AS is_known
    FROM history_days h LEFT JOIN active ON month <= h.report_date
    WHERE day(h.report_date) = 1 GROUP BY 1, 2
)
SELECT month_start, count(*) FILTER (is_active) AS active_users,
       count(*) FILTER (is_active AND NOT is_known) AS n_new,
       count(*) FILTER (is_active AND was_active) AS n_retained,
       count(*) FILTER (is_active AND is_known AND NOT was_active) AS n_returned,
       count(*) FILTER (was_active AND NOT is_active) AS n_lapsed
FROM states GROUP BY ALL
