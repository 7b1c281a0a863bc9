WITH records AS (
    SELECT * EXCLUDE (loaded_at), min(loaded_at) AS first_loaded, count(*) AS n_copies
    FROM user_records GROUP BY ALL
)
SELECT user_id, report_date, count(*) AS n_records, sum(n_copies - 1)::BIGINT AS n_repeats,
       coalesce(sum(total_purchase_amt), 0)::BIGINT AS purchase,
       coalesce(sum(total_redeem_amt), 0)::BIGINT AS redeem,
       first(balance ORDER BY first_loaded DESC, balance DESC) FILTER (balance IS NOT NULL) AS balance
FROM records GROUP BY user_id, report_date
