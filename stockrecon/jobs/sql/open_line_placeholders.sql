SELECT i.item_id, i.on_order, i.item_qty, l.line_id, l.finalized, l.received_qty
FROM inventory_items i JOIN po_lines l ON l.placeholder_id = i.item_id
WHERE l.finalized = 0
