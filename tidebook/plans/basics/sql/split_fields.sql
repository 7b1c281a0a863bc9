WITH split AS (SELECT *, string_split(line_text, ',') AS f FROM ledger_lines)
SELECT file_name, line_no, f[1] AS user_id,
       CASE WHEN regexp_full_match(f[2], '[0-9]{8}') AND f[2] >= '00010101'
            THEN try_strptime(f[2], '%Y%m%d')::DATE END AS report_date,
       CASE WHEN regexp_full_match(f[5], ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
            THEN f[5]::DOUBLE END AS purchase,
       CASE WHEN regexp_full_match(f[9], ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
            THEN f[9]::DOUBLE END AS redeem
FROM split
