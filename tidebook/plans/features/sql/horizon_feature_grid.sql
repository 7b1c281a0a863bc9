WITH training AS (
    SELECT * FROM joined
    WHERE report_date <= '2014-08-31'
      AND COLUMNS('^(sex|city|constellation|mfd_daily_yield|interest_.*|total_.*)$') IS NOT NULL
),
grid AS (
    SELECT DATE '2014-09-01' + unnest(range(30))::INT AS report_date, *
    FROM (SELECT sex, city, constellation, count(*) AS n_rows FROM training GROUP BY ALL)
)
SELECT * EXCLUDE (n_rows), strftime(report_date, '%Y%m%d') AS date_text,
       (dayofweek(report_date) + 1)::INT AS day_of_week,
       n_rows / (SELECT count(DISTINCT report_date) FROM training) AS weight,
       (SELECT arg_max(mfd_daily_yield, report_date) FROM training) AS mfd_daily_yield,
       (SELECT arg_max(interest_o_n, report_date) FROM training) AS interest_o_n
FROM grid
