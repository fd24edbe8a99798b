SELECT line_id, order_id, placeholder_id, finalized, ordered_qty, received_qty
FROM po_lines WHERE finalized = 1 AND received_qty > 0
