SELECT l.line_id, l.placeholder_id, i.item_id, i.on_order, i.item_qty, l.received_qty
FROM po_lines l JOIN inventory_items i ON l.placeholder_id = i.item_id
WHERE l.received_qty > 0 AND l.finalized = 0
