WITH latest AS (
    SELECT split_part(file_name, '_', 1) AS feed, day AS report_date, number
    FROM csv_values
    WHERE source_table = 'rate_lines' AND NOT is_ragged AND day IS NOT NULL
      AND len(list_filter(map_keys(field), lambda name:
          regexp_matches(name, '^(interest_|mfd_daily_yield)')
          AND field[name] IS NOT NULL AND number[name] IS NULL)) = 0
    QUALIFY row_number() OVER (PARTITION BY feed, day ORDER BY file_name DESC, line_no DESC) = 1
),
merged_yields AS (
    SELECT * FROM yields WHERE report_date NOT IN (SELECT report_date FROM latest WHERE feed = 'yields')
    UNION ALL
    SELECT report_date, number['mfd_daily_yield'] FROM latest WHERE feed = 'yields'
),
merged_rates AS (
    SELECT * FROM rates WHERE report_date NOT IN (SELECT report_date FROM latest WHERE feed = 'rates')
    UNION ALL
    SELECT report_date, number['interest_o_n'], number['interest_1_w'], number['interest_2_w'],
           number['interest_1_m'], number['interest_3_m'], number['interest_6_m'],
           number['interest_9_m'], number['interest_1_y']
    FROM latest WHERE feed = 'rates'
)
SELECT report_date AS mfd_date, * EXCLUDE (report_date)
FROM merged_yields FULL JOIN merged_rates USING (report_date)
