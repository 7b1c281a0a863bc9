SELECT feature, category, count(*) AS n_users,
       (row_number() OVER (PARTITION BY feature ORDER BY n_users DESC, category) - 1)::INT
           AS category_index
FROM (SELECT sex, city::VARCHAR AS city, constellation FROM user_profiles)
    UNPIVOT (category FOR feature IN (sex, city, constellation))
GROUP BY feature, category
