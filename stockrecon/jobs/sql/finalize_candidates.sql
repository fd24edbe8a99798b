SELECT i.item_id, i.item_qty, i.on_order, l.line_id, l.order_id, l.placeholder_id,
       l.ordered_qty, l.received_qty, l.finalized, o.order_number
FROM inventory_items i
JOIN po_lines l ON l.placeholder_id = i.item_id
JOIN purchase_orders o ON o.order_id = l.order_id
WHERE i.item_qty = 0 AND (l.finalized = 0 OR l.finalized IS NULL)
