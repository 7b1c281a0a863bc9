WITH headers AS (
    SELECT source_table, file_name, (generate_subscripts(fields, 1) - 1)::INT AS column_index,
           lower(unnest(fields)) AS column_name
    FROM csv_lines WHERE line_no = 1
),
cells AS (
    SELECT source_table, file_name, generate_subscripts(fields, 1) - 1 AS column_index,
           trim(unnest(fields), ' ') AS value
    FROM csv_rows WHERE NOT is_ragged
),
classed AS (
    SELECT *, CASE
        WHEN regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INT) IS NOT NULL THEN 1
        WHEN regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 2
        WHEN regexp_full_match(value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 3
        ELSE 4 END AS class
    FROM cells WHERE value <> ''
)
SELECT source_table, file_name, h.column_index, column_name,
       ['int', 'bigint', 'double', 'string'][coalesce(max(class), 4)] AS inferred_type,
       count(class) AS n_values, count(*) FILTER (class = 4) AS n_text
FROM headers h LEFT JOIN classed USING (source_table, file_name, column_index)
GROUP BY 1, 2, 3, 4
