SELECT l.line_id, l.ordered_qty, l.received_qty, CAST(l.ordered_qty - l.received_qty AS DECIMAL(19,4)) AS remaining,
       l.finalized, o.order_number
FROM po_lines l JOIN purchase_orders o ON o.order_id = l.order_id
WHERE l.received_qty > 0 AND l.ordered_qty <> l.received_qty
ORDER BY l.finalized ASC NULLS FIRST, remaining DESC, l.line_id ASC LIMIT 20
