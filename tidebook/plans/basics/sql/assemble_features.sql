SELECT report_date, [lag_1_purchase, lag_7_purchase, mfd_daily_yield, interest_o_n] AS features
FROM daily_features
