WITH links AS (
  SELECT 'po_lines.placeholder_id' AS child, 'inventory_items.item_id' AS parent, k.placeholder_id AS v,
         EXISTS (SELECT 1 FROM inventory_items p WHERE p.item_id = k.placeholder_id) AS found
  FROM po_lines k WHERE k.placeholder_id IS NOT NULL
  UNION ALL
  SELECT 'po_lines.order_id', 'purchase_orders.order_id', k.order_id,
         EXISTS (SELECT 1 FROM purchase_orders p WHERE p.order_id = k.order_id)
  FROM po_lines k WHERE k.order_id IS NOT NULL
  UNION ALL
  SELECT 'inventory_transactions.item_id', 'inventory_items.item_id', k.item_id,
         EXISTS (SELECT 1 FROM inventory_items p WHERE p.item_id = k.item_id)
  FROM inventory_transactions k WHERE k.item_id IS NOT NULL
  UNION ALL
  SELECT 'inventory_transactions.line_id', 'po_lines.line_id', k.line_id,
         EXISTS (SELECT 1 FROM po_lines p WHERE p.line_id = k.line_id)
  FROM inventory_transactions k WHERE k.line_id IS NOT NULL
), per AS (
  SELECT child, parent, v, found, count(*) AS n FROM links GROUP BY child, parent, v, found
)
SELECT child, parent, CAST(sum(n) AS BIGINT) AS non_null_refs,
       CAST(coalesce(sum(CASE WHEN NOT found THEN n END), 0) AS BIGINT) AS dangling,
       CAST(count(CASE WHEN found AND n >= 2 THEN 1 END) AS BIGINT) AS shared_parents
FROM per GROUP BY child, parent
