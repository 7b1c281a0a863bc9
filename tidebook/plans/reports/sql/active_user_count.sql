WITH split AS (
    SELECT string_split(l.line_text, ',') AS f
    FROM ledger_lines l ANTI JOIN ledger_lines h
        ON h.line_no = 1 AND h.file_name = l.file_name AND h.line_text = l.line_text
)
SELECT count(*) AS active_users FROM (
    SELECT f[1] FROM split
    WHERE f[1] <> '' AND regexp_full_match(f[2], '201408(0[1-9]|[12][0-9]|3[01])')
    GROUP BY ALL HAVING count(DISTINCT f[2]) >= 5
)
