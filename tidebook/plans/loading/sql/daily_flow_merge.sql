WITH batched AS (
    SELECT *, 1 + (loaded_at >= TIMESTAMPTZ '2014-08-01 00:00:00+00')::INT
                + (loaded_at >= TIMESTAMPTZ '2014-09-01 00:00:00+00')::INT AS batch,
           min(batch) OVER (PARTITION BY report_date) AS earliest
    FROM dated
)
SELECT report_date, count(*) AS n_rows,
       coalesce(sum(total_purchase_amt), 0)::BIGINT AS daily_purchase,
       coalesce(sum(total_redeem_amt), 0)::BIGINT AS daily_redeem,
       min(batch) AS first_batch, max(batch) AS last_batch,
       count(*) FILTER (batch > earliest) AS n_late
FROM batched GROUP BY ALL
