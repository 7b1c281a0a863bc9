SELECT * EXCLUDE (memo, loaded_at) FROM ledger
