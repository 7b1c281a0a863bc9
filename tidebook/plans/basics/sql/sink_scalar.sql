SELECT count(DISTINCT user_id) AS n_users FROM ledger
