SELECT l.line_id, l.order_id, l.placeholder_id, l.ordered_qty, l.received_qty,
       l.job_number, l.dimension, o.order_number
FROM po_lines l JOIN purchase_orders o ON o.order_id = l.order_id
WHERE l.received_qty > 0 AND l.finalized = 0 AND l.placeholder_id IS NOT NULL
