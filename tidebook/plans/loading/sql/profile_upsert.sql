WITH latest AS (
    SELECT whole['user_id'] AS user_id, field['sex'] AS sex, TRY_CAST(whole['city'] AS INT) AS city,
           field['constellation'] AS constellation
    FROM csv_values
    WHERE source_table = 'profile_lines' AND NOT is_ragged AND user_id IS NOT NULL
      AND (field['city'] IS NULL OR city IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT l.*, CASE
    WHEN s.user_id IS NULL THEN 'inserted'
    WHEN l.sex IS DISTINCT FROM s.sex OR l.city IS DISTINCT FROM s.city
      OR l.constellation IS DISTINCT FROM s.constellation THEN 'updated'
    ELSE 'unchanged' END AS outcome
FROM latest l LEFT JOIN user_profiles s ON s.user_id = l.user_id
UNION ALL
SELECT *, 'unchanged' FROM user_profiles ANTI JOIN latest USING (user_id)
