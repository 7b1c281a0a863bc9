WITH users AS (
    SELECT user_id, sum(total_purchase_amt + total_redeem_amt)::BIGINT AS flow_total
    FROM user_records GROUP BY ALL HAVING flow_total IS NOT NULL
)
SELECT *, dense_rank() OVER w AS user_rank, count(*) OVER w AS users_at_or_above,
       sum(flow_total) OVER w / nullif(sum(flow_total) OVER (), 0) AS cumulative_share
FROM users WINDOW w AS (ORDER BY flow_total DESC)
