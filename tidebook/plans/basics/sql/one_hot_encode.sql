WITH numbered AS (
    SELECT feature, category, count(*) OVER (PARTITION BY feature) AS n_values,
           (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT
               AS category_index
    FROM (SELECT sex, city::VARCHAR AS city, constellation FROM user_profiles)
        UNPIVOT (category FOR feature IN (sex, city, constellation))
    GROUP BY feature, category
)
SELECT feature, category, category_index,
       list_transform(range(n_values - 1), lambda slot: (slot = category_index)::DOUBLE) AS slots
FROM numbered
