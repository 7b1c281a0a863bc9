-- The cleaned views that the jobs' statements start from.
WITH real_dates AS (
    SELECT text, try_strptime(text, '%Y%m%d')::DATE AS day
    FROM (SELECT report_date AS text FROM ledger
          UNION SELECT mfd_date FROM fund_yields
          UNION SELECT mfd_date FROM bank_rates)
    WHERE regexp_full_match(text, '[0-9]{8}') AND text >= '00010101' AND day IS NOT NULL
),
dated AS (
    SELECT l.* REPLACE (d.day AS report_date) FROM ledger l JOIN real_dates d ON d.text = l.report_date
),
user_records AS (SELECT * FROM dated WHERE user_id IS NOT NULL),
profiled AS (SELECT * FROM dated JOIN user_profiles USING (user_id)),
yields AS (
    SELECT d.day AS report_date, if(isnan(mfd_daily_yield), NULL, mfd_daily_yield) AS mfd_daily_yield
    FROM fund_yields JOIN real_dates d ON d.text = mfd_date
),
rates AS (
    SELECT d.day AS report_date,
           if(isnan(COLUMNS('interest_.*')), NULL, COLUMNS('interest_.*')) AS "\0"
    FROM bank_rates JOIN real_dates d ON d.text = mfd_date
),
joined AS (SELECT * FROM profiled JOIN yields USING (report_date) JOIN rates USING (report_date)),
history_days AS (SELECT DATE '2013-07-01' + n::INT AS report_date FROM range(457) t(n)),
horizon_days AS (SELECT DATE '2014-09-01' + n::INT AS report_date FROM range(30) t(n)),
series AS (
    SELECT report_date, sum(total_purchase_amt)::BIGINT AS purchase,
           sum(total_redeem_amt)::BIGINT AS redeem
    FROM dated GROUP BY ALL
),
daily_features AS (
    SELECT report_date, purchase, redeem,
           coalesce(mfd_daily_yield, 0) AS mfd_daily_yield, coalesce(interest_o_n, 0) AS interest_o_n,
           coalesce(lag(purchase, 1) OVER w, trunc(avg(purchase) OVER ()))::BIGINT AS lag_1_purchase,
           coalesce(lag(purchase, 7) OVER w, trunc(avg(purchase) OVER ()))::BIGINT AS lag_7_purchase,
           coalesce(lag(redeem, 1) OVER w, trunc(avg(redeem) OVER ()))::BIGINT AS lag_1_redeem,
           coalesce(lag(redeem, 7) OVER w, trunc(avg(redeem) OVER ()))::BIGINT AS lag_7_redeem
    FROM series LEFT JOIN yields USING (report_date) LEFT JOIN rates USING (report_date)
    WINDOW w AS (ORDER BY report_date)
),
city_series AS (
    SELECT city, report_date, coalesce(sum(total_purchase_amt), 0)::BIGINT AS purchase,
           coalesce(sum(total_redeem_amt), 0)::BIGINT AS redeem
    FROM profiled GROUP BY ALL
),
csv_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM (SELECT 'ledger_lines' AS source_table, * FROM ledger_lines
          UNION ALL SELECT 'profile_lines', * FROM profile_lines
          UNION ALL SELECT 'rate_lines', * FROM rate_lines)
),
csv_headers AS (
    SELECT *, list_transform(fields, lambda name: lower(name)) AS names,
           list_transform(names, lambda name, i: if(list_position(names, name) = i, name, '#' || i)) AS keys
    FROM csv_lines WHERE line_no = 1
),
csv_rows AS (
    SELECT l.*, len(l.fields) <> len(h.keys) AS is_ragged,
           map(h.keys, list_transform(list_resize(l.fields, len(h.keys)), lambda f: nullif(f, ''))) AS field
    FROM csv_lines l JOIN csv_headers h USING (source_table, file_name)
    WHERE l.line_text NOT IN ('', h.line_text)
),
-- For each line, the fields that are 64-bit integers and those that are plain decimal numbers.
csv_values AS (
    SELECT *,
           map(map_keys(field), list_transform(map_values(field), lambda f:
               CASE WHEN regexp_full_match(f, ' *[+-]?[0-9]+ *') THEN TRY_CAST(f AS BIGINT) END)) AS whole,
           map(map_keys(field), list_transform(map_values(field), lambda f:
               CASE WHEN regexp_full_match(f, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
                    THEN TRY_CAST(f AS DOUBLE) END)) AS number,
           coalesce(field['report_date'], field['mfd_date']) AS date_text,
           CASE WHEN regexp_full_match(date_text, '[0-9]{8}') AND date_text >= '00010101'
                THEN try_strptime(date_text, '%Y%m%d')::DATE END AS day
    FROM csv_rows
),
checked_ledger_lines AS (
    SELECT *, CASE
        WHEN is_ragged THEN 'field_count'
        WHEN whole['user_id'] IS NULL THEN 'bad_user'
        WHEN day IS NULL THEN 'bad_date'
        WHEN len(list_filter(
            ['balance', 'prev_balance', 'total_purchase_amt', 'bank_purchase_amt',
             'wallet_purchase_amt', 'income_amt', 'total_redeem_amt'],
            lambda name: field[name] IS NOT NULL AND whole[name] IS NULL)) > 0 THEN 'bad_amount'
        ELSE 'accepted' END AS verdict
    FROM csv_values WHERE source_table = 'ledger_lines'
)
