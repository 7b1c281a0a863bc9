SELECT * FROM series LEFT JOIN yields USING (report_date) LEFT JOIN rates USING (report_date)
