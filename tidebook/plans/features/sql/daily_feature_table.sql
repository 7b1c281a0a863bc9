SELECT report_date, purchase::DOUBLE AS daily_purchase, redeem::DOUBLE AS daily_redeem,
       mfd_daily_yield, interest_o_n, COLUMNS('lag_.*')::DOUBLE
FROM daily_features
