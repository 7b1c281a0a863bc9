SELECT count(*) AS n_rows FROM user_records
