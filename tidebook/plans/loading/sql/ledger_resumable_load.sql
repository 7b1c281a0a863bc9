SELECT file_name, count(*) AS n_lines, count(*) FILTER (verdict IS NULL) AS n_skipped,
       count(*) FILTER (verdict = 'field_count') AS n_field_count,
       count(*) FILTER (verdict = 'bad_user') AS n_bad_user,
       count(*) FILTER (verdict = 'bad_date') AS n_bad_date,
       count(*) FILTER (verdict = 'bad_amount') AS n_bad_amount,
       count(*) FILTER (verdict = 'accepted') AS n_loaded
FROM ledger_lines LEFT JOIN checked_ledger_lines USING (file_name, line_no)
GROUP BY ALL
