WITH half AS (
  SELECT l.line_id, l.placeholder_id, i.item_id FROM po_lines l LEFT JOIN inventory_items i ON i.item_id = l.placeholder_id
  WHERE l.finalized = 1 AND l.placeholder_id IS NOT NULL AND (i.item_id IS NULL OR i.item_qty = 0)
), counted AS (
  SELECT o.order_id, o.finalized_count, (SELECT count(*) FROM po_lines l WHERE l.order_id = o.order_id AND l.finalized = 1) AS n
  FROM purchase_orders o
)
SELECT 'po_lines' AS table_name, line_id AS row_key, 'unlink' AS action, placeholder_id AS old_value, CAST(NULL AS BIGINT) AS new_value FROM half
UNION ALL
SELECT DISTINCT 'inventory_items', item_id, 'delete', CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM half
WHERE item_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM po_lines l WHERE l.placeholder_id = half.item_id AND l.finalized IS DISTINCT FROM 1)
UNION ALL
SELECT 'purchase_orders', order_id, 'recount', finalized_count, n FROM counted WHERE finalized_count IS DISTINCT FROM n
