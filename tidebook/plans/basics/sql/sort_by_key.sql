SELECT * FROM series ORDER BY report_date
