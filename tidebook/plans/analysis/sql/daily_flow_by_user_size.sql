WITH bands AS (
    SELECT user_id, 1 + 10 * (rank() OVER (ORDER BY max(balance)) - 1) // count(*) OVER () AS band
    FROM user_records WHERE balance IS NOT NULL GROUP BY user_id
)
SELECT report_date, coalesce(band, 0)::INT AS size_band, count(DISTINCT user_id) AS n_users,
       coalesce(sum(total_purchase_amt), 0)::BIGINT AS purchase,
       coalesce(sum(total_redeem_amt), 0)::BIGINT AS redeem
FROM user_records LEFT JOIN bands USING (user_id) GROUP BY ALL
