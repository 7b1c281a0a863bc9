SELECT feature, category, count(*) AS n_rows,
       (row_number() OVER (PARTITION BY feature ORDER BY n_rows DESC, category) - 1)::INT
           AS category_index
FROM (SELECT sex, city::VARCHAR AS city, constellation FROM joined)
    UNPIVOT (category FOR feature IN (sex, city, constellation))
GROUP BY feature, category
