SELECT * EXCLUDE (mfd_daily_yield, interest_o_n) FROM daily_features
