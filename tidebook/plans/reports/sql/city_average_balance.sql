SELECT TRY_CAST(p.whole['city'] AS INT) AS city, avg(l.number['balance']) AS average_balance
FROM csv_values l JOIN csv_values p ON l.whole['user_id'] = p.whole['user_id']
WHERE l.source_table = 'ledger_lines' AND p.source_table = 'profile_lines'
  AND l.date_text = '20140301'
GROUP BY ALL
