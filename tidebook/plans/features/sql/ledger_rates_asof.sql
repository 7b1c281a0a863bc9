SELECT user_id, l.report_date, total_purchase_amt, total_redeem_amt,
       mfd_daily_yield, (l.report_date - y.report_date)::INT AS yield_age_days,
       interest_o_n, (l.report_date - r.report_date)::INT AS rate_age_days
FROM dated l
ASOF LEFT JOIN (FROM yields WHERE mfd_daily_yield IS NOT NULL) y ON l.report_date >= y.report_date
ASOF LEFT JOIN (FROM rates WHERE interest_o_n IS NOT NULL) r ON l.report_date >= r.report_date
