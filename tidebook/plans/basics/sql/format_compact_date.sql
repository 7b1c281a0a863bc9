SELECT user_id, strftime(report_date, '%Y%m%d') AS date_text,
       strftime(last_day(report_date), '%Y%m%d') AS month_end_text
FROM dated
