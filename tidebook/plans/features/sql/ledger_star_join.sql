SELECT user_id, report_date, total_purchase_amt, total_redeem_amt, sex, city, constellation,
       year(report_date)::INT AS report_year, month(report_date)::INT AS report_month,
       (dayofweek(report_date) + 1)::INT AS day_of_week, mfd_daily_yield, COLUMNS('interest_.*')
FROM joined
