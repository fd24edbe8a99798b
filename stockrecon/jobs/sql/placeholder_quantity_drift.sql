SELECT l.line_id, l.order_id, i.item_id, l.ordered_qty, l.received_qty, i.item_qty,
       CAST(CASE WHEN l.ordered_qty - l.received_qty < 0 THEN 0 ELSE l.ordered_qty - l.received_qty END AS DECIMAL(19,4)) AS expected_qty,
       CAST(i.item_qty - CASE WHEN l.ordered_qty - l.received_qty < 0 THEN 0 ELSE l.ordered_qty - l.received_qty END AS DECIMAL(20,4)) AS drift
FROM po_lines l JOIN inventory_items i ON i.item_id = l.placeholder_id
WHERE (l.finalized = 0 OR l.finalized IS NULL) AND i.on_order = 1
  AND (i.item_qty - CASE WHEN l.ordered_qty - l.received_qty < 0 THEN 0 ELSE l.ordered_qty - l.received_qty END IS NULL
       OR i.item_qty - CASE WHEN l.ordered_qty - l.received_qty < 0 THEN 0 ELSE l.ordered_qty - l.received_qty END <> 0)
