SELECT user_id, min(report_date) OVER (PARTITION BY user_id) AS first_date,
       report_date AS last_date, balance
FROM user_records WHERE balance IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY report_date DESC, loaded_at DESC, balance DESC) = 1
