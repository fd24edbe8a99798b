WITH selected AS (
  SELECT l.line_id, l.order_id, l.placeholder_id, i.on_order = 1 AND i.item_qty <= 0 AS fits
  FROM po_lines l JOIN purchase_orders o USING (order_id) LEFT JOIN inventory_items i ON i.item_id = l.placeholder_id
  WHERE l.received_qty > 0 AND l.finalized = 0 AND l.placeholder_id IS NOT NULL AND l.received_qty >= l.ordered_qty
), walked AS (
  SELECT *, coalesce(fits, false) AND row_number() OVER (PARTITION BY placeholder_id ORDER BY order_id, line_id) = 1 AS accepted
  FROM selected
)
SELECT order_id, order_number, CAST(count(*) AS BIGINT) AS selected_lines,
       CAST(count(*) FILTER (WHERE accepted) AS BIGINT) AS finalized_lines,
       CAST(count(*) FILTER (WHERE NOT accepted) AS BIGINT) AS skipped_lines,
       CAST(finalized_count + count(*) FILTER (WHERE accepted) AS BIGINT) AS finalized_count
FROM walked JOIN purchase_orders USING (order_id) GROUP BY order_id, order_number, finalized_count
