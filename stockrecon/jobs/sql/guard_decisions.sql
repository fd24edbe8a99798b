WITH sel AS (
  SELECT 'any_receipt' AS policy, l.line_id, l.order_id, l.placeholder_id
  FROM po_lines l JOIN purchase_orders o ON o.order_id = l.order_id
  WHERE l.received_qty > 0 AND l.finalized = 0 AND l.placeholder_id IS NOT NULL
  UNION ALL
  SELECT 'full_receipt', l.line_id, l.order_id, l.placeholder_id
  FROM po_lines l JOIN purchase_orders o ON o.order_id = l.order_id
  WHERE l.received_qty > 0 AND l.received_qty >= l.ordered_qty AND l.finalized = 0
    AND l.placeholder_id IS NOT NULL
), g AS (
  SELECT s.*, i.item_id AS found_item, i.on_order, i.item_qty,
    CASE WHEN i.item_id IS NULL THEN 'not_found'
         WHEN i.on_order IS DISTINCT FROM 1 THEN 'not_on_order'
         WHEN s.policy = 'full_receipt' AND i.item_qty IS NULL THEN 'qty_null'
         WHEN s.policy = 'full_receipt' AND i.item_qty > 0 THEN 'qty_positive'
    END AS item_reason
  FROM sel s LEFT JOIN inventory_items i ON i.item_id = s.placeholder_id
), r AS (
  SELECT g.*, CASE WHEN item_reason IS NOT NULL THEN item_reason
    WHEN row_number() OVER (PARTITION BY policy, placeholder_id, item_reason IS NULL
                            ORDER BY order_id, line_id) > 1 THEN 'not_found' END AS skip_reason
  FROM g
)
SELECT policy, line_id, order_id, placeholder_id, on_order, item_qty,
       CASE WHEN skip_reason IS NULL THEN 'finalize' ELSE 'skip' END AS decision, skip_reason
FROM r
