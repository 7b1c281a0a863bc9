SELECT user_id, report_date,
       [mfd_daily_yield, interest_o_n, interest_1_w, interest_2_w, interest_1_m, interest_3_m,
        interest_6_m, interest_9_m, interest_1_y] AS features
FROM joined WHERE mfd_daily_yield IS NOT NULL AND COLUMNS('interest_.*') IS NOT NULL
