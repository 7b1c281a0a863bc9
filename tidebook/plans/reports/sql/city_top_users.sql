SELECT TRY_CAST(p.whole['city'] AS INT) AS city_name, l.whole['user_id'] AS user_id,
       sum(l.whole['total_purchase_amt'] + l.whole['total_redeem_amt'])::BIGINT AS flow_total
FROM csv_values l JOIN csv_values p ON l.whole['user_id'] = p.whole['user_id']
WHERE l.source_table = 'ledger_lines' AND p.source_table = 'profile_lines'
  AND l.date_text LIKE '201408%'
GROUP BY 1, 2
QUALIFY dense_rank() OVER (PARTITION BY city_name ORDER BY flow_total DESC NULLS LAST) <= 3
