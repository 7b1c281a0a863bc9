SELECT DISTINCT user_id, report_date FROM user_records
