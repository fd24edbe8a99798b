WITH plan AS (
  SELECT l.line_id, l.order_id, i.item_id FROM inventory_items i JOIN po_lines l ON l.placeholder_id = i.item_id
  JOIN purchase_orders o ON o.order_id = l.order_id
  WHERE i.item_qty = 0 AND (l.finalized = 0 OR l.finalized IS NULL)
)
SELECT DISTINCT 'inventory_items' AS table_name, item_id AS row_key, 'deleted' AS change, CAST(NULL AS VARCHAR[]) AS changed_columns FROM plan
UNION ALL
SELECT 'po_lines', line_id, 'updated', ['placeholder_id', 'finalized'] FROM plan
UNION ALL
SELECT 'purchase_orders', order_id, 'updated', ['finalized_count'] FROM purchase_orders
WHERE finalized_count IS NOT NULL AND order_id IN (SELECT order_id FROM plan)
