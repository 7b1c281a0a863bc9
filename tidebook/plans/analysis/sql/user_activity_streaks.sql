WITH days AS (
    SELECT *, report_date - (row_number() OVER (PARTITION BY user_id ORDER BY report_date))::INT AS island
    FROM (SELECT DISTINCT user_id, report_date FROM user_records)
),
streaks AS (
    SELECT user_id, min(report_date) AS first_day, count(*) AS n_days,
           island - lag(island) OVER (PARTITION BY user_id ORDER BY island) AS pause
    FROM days GROUP BY user_id, island
)
SELECT user_id, sum(n_days)::INT AS active_days, count(*)::INT AS n_streaks,
       max(n_days)::INT AS longest_streak,
       first(first_day ORDER BY n_days DESC, first_day) AS longest_start,
       coalesce(max(pause), 0)::INT AS longest_pause
FROM streaks GROUP BY ALL
