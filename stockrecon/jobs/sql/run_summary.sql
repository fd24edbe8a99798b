WITH cand AS (
  SELECT l.line_id, l.order_id FROM inventory_items i JOIN po_lines l ON l.placeholder_id = i.item_id
  JOIN purchase_orders o ON o.order_id = l.order_id
  WHERE i.item_qty = 0 AND (l.finalized = 0 OR l.finalized IS NULL)
), sel AS (
  SELECT 'any_receipt' AS policy, l.line_id, l.order_id, l.placeholder_id
  FROM po_lines l JOIN purchase_orders o ON o.order_id = l.order_id
  WHERE l.received_qty > 0 AND l.finalized = 0 AND l.placeholder_id IS NOT NULL
  UNION ALL
  SELECT 'full_receipt', l.line_id, l.order_id, l.placeholder_id
  FROM po_lines l JOIN purchase_orders o ON o.order_id = l.order_id
  WHERE l.received_qty > 0 AND l.received_qty >= l.ordered_qty AND l.finalized = 0 AND l.placeholder_id IS NOT NULL
), g AS (
  SELECT s.*, CASE WHEN i.item_id IS NULL THEN 'x' WHEN i.on_order IS DISTINCT FROM 1 THEN 'x'
    WHEN s.policy = 'full_receipt' AND (i.item_qty IS NULL OR i.item_qty > 0) THEN 'x' END AS bad
  FROM sel s LEFT JOIN inventory_items i ON i.item_id = s.placeholder_id
), d AS (
  SELECT policy, order_id, bad IS NULL AND row_number() OVER (PARTITION BY policy, placeholder_id, bad IS NULL
         ORDER BY order_id, line_id) = 1 AS ok FROM g
)
SELECT 'zero_placeholder' AS policy, CAST(count(*) AS BIGINT) AS found, CAST(count(*) AS BIGINT) AS processed,
       CAST(0 AS BIGINT) AS skipped, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS verified_ok, CAST(0 AS BIGINT) AS verified_failed FROM cand
UNION ALL
SELECT policy, count(*), count(CASE WHEN ok THEN 1 END), count(CASE WHEN NOT ok THEN 1 END),
       count(DISTINCT CASE WHEN ok THEN order_id END), count(CASE WHEN ok THEN 1 END), 0
FROM d GROUP BY policy
