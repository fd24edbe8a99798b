SELECT l.line_id, l.finalized, l.placeholder_id, o.order_number
FROM po_lines l JOIN purchase_orders o ON o.order_id = l.order_id
WHERE l.finalized = 1 AND l.placeholder_id IS NULL
