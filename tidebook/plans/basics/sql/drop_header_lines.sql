SELECT l.* FROM ledger_lines l ANTI JOIN ledger_lines h
    ON h.line_no = 1 AND h.file_name = l.file_name AND h.line_text = l.line_text
