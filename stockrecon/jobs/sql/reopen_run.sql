WITH sel AS (
  SELECT l.line_id, l.order_id, l.ordered_qty - l.received_qty AS remaining,
         row_number() OVER (ORDER BY l.order_id, l.line_id) AS rnk
  FROM po_lines l JOIN purchase_orders o ON o.order_id = l.order_id
  WHERE l.finalized = 1 AND l.received_qty > 0 AND l.received_qty < l.ordered_qty AND l.placeholder_id IS NULL
), f AS (
  SELECT coalesce(max(m), 0) + 1 AS first FROM (SELECT max(item_id) AS m FROM inventory_items
                                                 UNION ALL SELECT max(placeholder_id) FROM po_lines)
), per_order AS (SELECT order_id, count(*) AS n FROM sel GROUP BY order_id)
SELECT s.line_id, s.order_id, CAST(f.first + s.rnk - 1 AS BIGINT) AS new_item_id,
       CAST(s.remaining AS DECIMAL(19,4)) AS item_qty, CAST(0 AS TINYINT) AS finalized,
       CAST(f.first + s.rnk - 1 AS BIGINT) AS placeholder_id, o.finalized_count - c.n AS finalized_count
FROM sel s CROSS JOIN f JOIN purchase_orders o ON o.order_id = s.order_id JOIN per_order c ON c.order_id = s.order_id
