SELECT * FROM po_lines ORDER BY line_id LIMIT 10
