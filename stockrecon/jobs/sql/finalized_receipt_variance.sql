SELECT l.line_id, l.order_id, o.order_number, l.placeholder_id, l.ordered_qty, l.received_qty,
       CAST(l.ordered_qty - l.received_qty AS DECIMAL(19,4)) AS remaining,
       CASE WHEN l.ordered_qty - l.received_qty > 0 THEN 'partial' ELSE 'over' END AS variance,
       CAST(CASE WHEN l.ordered_qty - l.received_qty > 0 THEN NULL ELSE l.received_qty - l.ordered_qty END AS DECIMAL(19,4)) AS excess
FROM po_lines l JOIN purchase_orders o ON o.order_id = l.order_id
WHERE l.finalized = 1 AND l.received_qty > 0 AND l.received_qty <> l.ordered_qty
