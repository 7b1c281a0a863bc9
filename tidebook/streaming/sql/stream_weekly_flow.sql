WITH timed AS (
    SELECT *, date_trunc('week', report_date)::DATE AS week_start,
           epoch(loaded_at) >= epoch(week_start + 10) AS is_late
    FROM dated
)
SELECT week_start, count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late,
       coalesce(sum(total_purchase_amt) FILTER (NOT is_late), 0)::BIGINT AS purchase,
       coalesce(sum(total_redeem_amt) FILTER (NOT is_late), 0)::BIGINT AS redeem,
       coalesce(sum(total_purchase_amt) FILTER (is_late), 0)::BIGINT AS late_purchase,
       coalesce(sum(total_redeem_amt) FILTER (is_late), 0)::BIGINT AS late_redeem
FROM timed GROUP BY ALL
