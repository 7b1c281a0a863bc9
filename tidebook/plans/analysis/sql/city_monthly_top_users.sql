WITH ranked AS (
    SELECT date_trunc('month', report_date)::DATE AS month_start, city, user_id,
           sum(total_purchase_amt + total_redeem_amt)::BIGINT AS flow_total,
           (dense_rank() OVER (
               PARTITION BY month_start, city ORDER BY flow_total DESC NULLS LAST))::INT AS user_rank
    FROM profiled GROUP BY 1, 2, 3
)
SELECT r.*, p.user_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.user_id = r.user_id AND p.month_start = r.month_start - INTERVAL 1 MONTH
WHERE r.user_rank <= 3
