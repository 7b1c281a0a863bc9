SELECT user_id, l.report_date AS date_text, d.day AS report_date
FROM ledger l LEFT JOIN real_dates d ON d.text = l.report_date
