WITH plan AS (
  SELECT l.line_id, i.item_id FROM inventory_items i JOIN po_lines l ON l.placeholder_id = i.item_id
  JOIN purchase_orders o ON o.order_id = l.order_id
  WHERE i.item_qty = 0 AND (l.finalized = 0 OR l.finalized IS NULL)
), after_lines AS (
  SELECT CASE WHEN p.line_id IS NOT NULL THEN 1 ELSE l.finalized END AS finalized, l.received_qty
  FROM po_lines l LEFT JOIN (SELECT DISTINCT line_id FROM plan) p ON p.line_id = l.line_id
), after_items AS (
  SELECT on_order FROM inventory_items WHERE item_id NOT IN (SELECT item_id FROM plan)
), b AS (
  SELECT 'finalized_lines' AS metric, (SELECT count(*) FROM po_lines WHERE finalized = 1) AS before,
         (SELECT count(*) FROM after_lines WHERE finalized = 1) AS after
  UNION ALL SELECT 'open_zero_flag_lines', (SELECT count(*) FROM po_lines WHERE finalized = 0),
         (SELECT count(*) FROM after_lines WHERE finalized = 0)
  UNION ALL SELECT 'received_open', (SELECT count(*) FROM po_lines WHERE received_qty > 0 AND finalized = 0),
         (SELECT count(*) FROM after_lines WHERE received_qty > 0 AND finalized = 0)
  UNION ALL SELECT 'placeholder_items', (SELECT count(*) FROM inventory_items WHERE on_order = 1),
         (SELECT count(*) FROM after_items WHERE on_order = 1)
)
SELECT metric, CAST(before AS BIGINT) AS before, CAST(after AS BIGINT) AS after, CAST(after - before AS BIGINT) AS change FROM b
