SELECT i.item_id, i.item_qty, i.on_order, i.stock, i.job FROM inventory_items i
WHERE i.item_qty = 0 AND NOT EXISTS (SELECT 1 FROM po_lines l WHERE l.placeholder_id = i.item_id)
