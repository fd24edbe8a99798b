SELECT l.line_id, l.order_id, o.order_number, l.finalized,
  CASE WHEN l.finalized = 1 THEN 'FINALIZED' ELSE 'NOT FINALIZED' END AS finalized_label,
  l.ordered_qty, l.received_qty, CAST(l.ordered_qty - l.received_qty AS DECIMAL(19,4)) AS remaining,
  CASE WHEN l.placeholder_id IS NULL THEN 'none' WHEN i.item_id IS NOT NULL THEN 'exists' ELSE 'missing' END AS link_state,
  i.on_order AS item_on_order, i.item_qty
FROM po_lines l JOIN purchase_orders o ON o.order_id = l.order_id
LEFT JOIN inventory_items i ON i.item_id = l.placeholder_id
