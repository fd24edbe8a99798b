WITH plan AS (
  SELECT l.line_id, l.order_id, i.item_id, o.order_number FROM inventory_items i
  JOIN po_lines l ON l.placeholder_id = i.item_id JOIN purchase_orders o ON o.order_id = l.order_id
  WHERE i.item_qty = 0 AND (l.finalized = 0 OR l.finalized IS NULL)
)
SELECT line_id, order_number, 1 AS step, 'inventory_items' AS table_name, 'delete' AS action, item_id AS row_key,
       CAST(NULL AS TINYINT) AS new_finalized, CAST(NULL AS BIGINT) AS new_placeholder_id, CAST(NULL AS BIGINT) AS counter_delta
FROM plan
UNION ALL SELECT line_id, order_number, 2, 'po_lines', 'update', line_id, 1, NULL, NULL FROM plan
UNION ALL SELECT line_id, order_number, 3, 'purchase_orders', 'increment', order_id, NULL, NULL, 1 FROM plan
