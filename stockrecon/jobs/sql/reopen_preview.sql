WITH sel AS (
  SELECT l.line_id, l.order_id, l.ordered_qty - l.received_qty AS remaining,
         row_number() OVER (ORDER BY l.order_id, l.line_id) AS rnk
  FROM po_lines l JOIN purchase_orders o ON o.order_id = l.order_id
  WHERE l.finalized = 1 AND l.received_qty > 0 AND l.received_qty < l.ordered_qty AND l.placeholder_id IS NULL
), f AS (
  SELECT coalesce(max(m), 0) + 1 AS first FROM (SELECT max(item_id) AS m FROM inventory_items
                                                 UNION ALL SELECT max(placeholder_id) FROM po_lines)
), p AS (SELECT sel.*, f.first + sel.rnk - 1 AS new_id FROM sel, f)
SELECT line_id, 1 AS step, 'inventory_items' AS table_name, 'insert' AS action, new_id AS row_key,
       CAST(remaining AS DECIMAL(19,4)) AS new_item_qty, CAST(NULL AS TINYINT) AS new_finalized,
       CAST(NULL AS BIGINT) AS new_placeholder_id, CAST(NULL AS BIGINT) AS counter_delta
FROM p
UNION ALL SELECT line_id, 2, 'po_lines', 'update', line_id, NULL, 0, new_id, NULL FROM p
UNION ALL SELECT line_id, 3, 'purchase_orders', 'decrement', order_id, NULL, NULL, NULL, -1 FROM p
