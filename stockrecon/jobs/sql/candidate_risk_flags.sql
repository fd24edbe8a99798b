WITH c AS (
  SELECT l.line_id, i.item_id, o.order_number, i.on_order,
    CASE WHEN l.received_qty >= l.ordered_qty THEN 'Fully Received'
         WHEN l.received_qty > 0 THEN 'Partially Received' ELSE 'Not Received' END AS receive_status
  FROM inventory_items i JOIN po_lines l ON l.placeholder_id = i.item_id
  JOIN purchase_orders o ON o.order_id = l.order_id
  WHERE i.item_qty = 0 AND (l.finalized = 0 OR l.finalized IS NULL)
)
SELECT c.line_id, c.item_id, c.order_number, c.receive_status,
       c.on_order IS DISTINCT FROM 1 AS not_on_order,
       (SELECT count(*) FROM po_lines x WHERE x.placeholder_id = c.item_id) >= 2 AS shared_item,
       c.receive_status <> 'Fully Received' OR c.on_order IS DISTINCT FROM 1
         OR (SELECT count(*) FROM po_lines x WHERE x.placeholder_id = c.item_id) >= 2 AS risky
FROM c
