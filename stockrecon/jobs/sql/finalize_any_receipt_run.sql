WITH sel AS (
  SELECT l.line_id, l.order_id, l.placeholder_id FROM po_lines l JOIN purchase_orders o ON o.order_id = l.order_id
  WHERE l.received_qty > 0  AND l.finalized = 0 AND l.placeholder_id IS NOT NULL
), g AS (
  SELECT s.*, CASE WHEN i.item_id IS NULL THEN 'not_found' WHEN i.on_order IS DISTINCT FROM 1 THEN 'not_on_order'
     END AS item_reason
  FROM sel s LEFT JOIN inventory_items i ON i.item_id = s.placeholder_id
), d AS (
  SELECT g.*, CASE WHEN item_reason IS NOT NULL THEN item_reason
    WHEN row_number() OVER (PARTITION BY placeholder_id, item_reason IS NULL ORDER BY order_id, line_id) > 1
    THEN 'not_found' END AS skip_reason
  FROM g
), per_order AS (SELECT order_id, count(*) AS n FROM d WHERE skip_reason IS NULL GROUP BY order_id)
SELECT d.line_id, d.order_id, d.placeholder_id AS item_id,
  CASE WHEN d.skip_reason IS NULL THEN 'finalize' ELSE 'skip' END AS decision, d.skip_reason,
  CASE WHEN d.skip_reason IS NULL THEN CAST(1 AS TINYINT) ELSE l.finalized END AS finalized,
  CASE WHEN d.skip_reason IS NULL THEN NULL ELSE l.placeholder_id END AS placeholder_id,
  o.finalized_count + coalesce(c.n, 0) AS finalized_count
FROM d JOIN po_lines l ON l.line_id = d.line_id JOIN purchase_orders o ON o.order_id = d.order_id
LEFT JOIN per_order c ON c.order_id = d.order_id
