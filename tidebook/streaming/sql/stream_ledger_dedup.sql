SELECT DISTINCT * EXCLUDE (loaded_at) FROM user_records
