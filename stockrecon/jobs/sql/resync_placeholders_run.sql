WITH covered AS (
  SELECT line_id, placeholder_id, greatest(ordered_qty - coalesce(received_qty, 0), 0) AS awaited,
         row_number() OVER (PARTITION BY placeholder_id ORDER BY line_id) AS turn
  FROM po_lines WHERE coalesce(finalized, 0) = 0 AND ordered_qty IS NOT NULL
), placed AS (
  SELECT c.line_id, c.awaited, i.item_id, i.item_qty
  FROM covered c LEFT JOIN inventory_items i ON i.item_id = c.placeholder_id AND i.on_order = 1 AND c.turn = 1
), top AS (
  SELECT greatest((SELECT max(item_id) FROM inventory_items), (SELECT max(placeholder_id) FROM po_lines)) AS id
)
SELECT CAST(top.id + row_number() OVER (ORDER BY line_id) AS BIGINT) AS item_id, line_id, 'create' AS action,
       CAST(NULL AS DECIMAL(18, 4)) AS old_qty, CAST(awaited AS DECIMAL(18, 4)) AS new_qty
FROM placed, top WHERE item_id IS NULL
UNION ALL
SELECT item_id, line_id, 'correct', item_qty, awaited FROM placed WHERE item_id IS NOT NULL AND item_qty IS DISTINCT FROM awaited
UNION ALL
SELECT item_id, NULL, 'remove', item_qty, NULL FROM inventory_items i
WHERE on_order = 1 AND item_qty = 0 AND NOT EXISTS (SELECT 1 FROM po_lines l WHERE l.placeholder_id = i.item_id)
