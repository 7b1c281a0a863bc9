SELECT file_name, line_no, line_text, verdict AS reason
FROM checked_ledger_lines WHERE verdict <> 'accepted'
