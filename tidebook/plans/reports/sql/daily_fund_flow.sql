WITH split AS (
    SELECT string_split(l.line_text, ',') AS f
    FROM ledger_lines l ANTI JOIN ledger_lines h
        ON h.line_no = 1 AND h.file_name = l.file_name AND h.line_text = l.line_text
),
good AS (
    SELECT try_strptime(f[2], '%Y%m%d')::DATE AS report_date,
           TRY_CAST(f[5] AS DECIMAL(38, 18)) AS purchase, TRY_CAST(f[9] AS DECIMAL(38, 18)) AS redeem
    FROM split
    WHERE regexp_full_match(f[2], '[0-9]{8}') AND f[2] >= '00010101' AND report_date IS NOT NULL
      AND regexp_full_match(f[5], '| *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
      AND regexp_full_match(f[9], '| *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
)
SELECT report_date, trunc(coalesce(sum(purchase), 0))::BIGINT AS daily_purchase,
       trunc(coalesce(sum(redeem), 0))::BIGINT AS daily_redeem,
       concat_ws(' ', strftime(report_date, '%Y%m%d'), daily_purchase, daily_redeem) AS report_line
FROM good GROUP BY report_date
