SELECT user_id, report_date, year(report_date)::INT AS year, month(report_date)::INT AS month,
       (dayofweek(report_date) + 1)::INT AS weekday
FROM dated
