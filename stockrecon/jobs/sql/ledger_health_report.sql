WITH lj AS (
  SELECT l.*, o.order_id IS NOT NULL AS has_order, i.item_id AS found_item, i.item_qty
  FROM po_lines l LEFT JOIN purchase_orders o ON o.order_id = l.order_id
  LEFT JOIN inventory_items i ON i.item_id = l.placeholder_id
), ph AS (
  SELECT placeholder_id, count(*) AS n FROM po_lines WHERE placeholder_id IS NOT NULL GROUP BY placeholder_id
), fin AS (
  SELECT order_id, count(*) AS f FROM po_lines WHERE finalized = 1 GROUP BY order_id
), m AS (
  SELECT 'orders' AS metric, (SELECT count(*) FROM purchase_orders) AS value
  UNION ALL SELECT 'lines', (SELECT count(*) FROM po_lines)
  UNION ALL SELECT 'items', (SELECT count(*) FROM inventory_items)
  UNION ALL SELECT 'lines_finalized', (SELECT count(*) FROM po_lines WHERE finalized = 1)
  UNION ALL SELECT 'lines_open', (SELECT count(*) FROM po_lines WHERE finalized = 0 OR finalized IS NULL)
  UNION ALL SELECT 'received_open', (SELECT count(*) FROM po_lines WHERE received_qty > 0 AND finalized = 0)
  UNION ALL SELECT 'placeholders', (SELECT count(*) FROM inventory_items WHERE on_order = 1)
  UNION ALL SELECT 'candidates', (SELECT count(*) FROM lj WHERE (finalized = 0 OR finalized IS NULL)
                                  AND found_item IS NOT NULL AND item_qty = 0 AND has_order)
  UNION ALL SELECT 'orphan_zero_items', (SELECT count(*) FROM inventory_items i WHERE item_qty = 0
                                         AND NOT EXISTS (SELECT 1 FROM ph WHERE ph.placeholder_id = i.item_id))
  UNION ALL SELECT 'half_finalized', (SELECT count(*) FROM lj WHERE finalized = 1 AND found_item IS NOT NULL AND item_qty = 0)
  UNION ALL SELECT 'dangling_links', (SELECT count(*) FROM lj WHERE placeholder_id IS NOT NULL AND found_item IS NULL)
  UNION ALL SELECT 'shared_placeholders', (SELECT count(*) FROM ph WHERE n >= 2)
  UNION ALL SELECT 'lines_without_order', (SELECT count(*) FROM lj WHERE order_id IS NOT NULL AND NOT has_order)
  UNION ALL SELECT 'counter_mismatches', (SELECT count(*) FROM purchase_orders o LEFT JOIN fin ON fin.order_id = o.order_id
                                          WHERE o.finalized_count IS NULL OR o.finalized_count <> coalesce(fin.f, 0))
  UNION ALL SELECT 'reopen_candidates', (SELECT count(*) FROM lj WHERE finalized = 1 AND received_qty > 0
                                         AND received_qty < ordered_qty AND placeholder_id IS NULL AND has_order)
)
SELECT metric, CAST(value AS BIGINT) AS value FROM m
