SELECT file_name, line_no, field['balance'] AS balance_text, number['balance'] AS balance
FROM csv_values WHERE source_table = 'ledger_lines'
