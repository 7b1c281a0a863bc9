WITH vocabulary AS (
    SELECT feature, category, count(*) OVER (PARTITION BY feature) AS n_values,
           row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) AS place
    FROM (SELECT sex, constellation FROM joined) UNPIVOT (category FOR feature IN (sex, constellation))
    GROUP BY feature, category
),
encoded AS (
    SELECT *, list_transform(range(1, n_values), lambda slot: (slot = place)::DOUBLE) AS slots
    FROM vocabulary
)
SELECT user_id, report_date, total_purchase_amt AS label,
       [year(report_date), month(report_date), dayofweek(report_date) + 1, mfd_daily_yield,
        interest_o_n, interest_1_w, interest_2_w, interest_1_m, interest_3_m, interest_6_m,
        interest_9_m, interest_1_y] || s.slots || c.slots AS features
FROM joined
JOIN encoded s ON s.feature = 'sex' AND s.category = sex
JOIN encoded c ON c.feature = 'constellation' AND c.category = constellation
WHERE mfd_daily_yield IS NOT NULL AND COLUMNS('interest_.*') IS NOT NULL
