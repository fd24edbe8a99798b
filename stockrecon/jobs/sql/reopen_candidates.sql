SELECT l.line_id, l.order_id, o.order_number, l.ordered_qty, l.received_qty,
       CAST(l.ordered_qty - l.received_qty AS DECIMAL(19,4)) AS remaining,
       l.shape_id, l.grade_id, l.size_id, l.job_number, l.dimension
FROM po_lines l JOIN purchase_orders o ON o.order_id = l.order_id
WHERE l.finalized = 1 AND l.received_qty > 0 AND l.received_qty < l.ordered_qty
  AND l.placeholder_id IS NULL
