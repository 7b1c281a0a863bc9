WITH records AS (
    SELECT field['user_id'] AS user_id, field['report_date'] AS day FROM csv_rows WHERE source_table = 'ledger_lines'
),
residents AS (
    SELECT DISTINCT field['user_id'] AS user_id, field['city'] AS city FROM csv_rows WHERE source_table = 'profile_lines'
)
SELECT city, count(DISTINCT h.user_id) AS n_holders, count(DISTINCT a.user_id) AS n_stayed,
       count(a.user_id) AS august_rows
FROM residents h LEFT JOIN records a ON a.user_id = h.user_id AND starts_with(a.day, '201408')
WHERE h.user_id IN (SELECT user_id FROM records WHERE day = '20140301')
GROUP BY city
