SELECT user_id AS account, report_date AS balance_date, balance FROM dated
