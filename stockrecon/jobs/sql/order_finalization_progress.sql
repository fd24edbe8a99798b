WITH z AS (SELECT DISTINCT item_id FROM inventory_items WHERE item_qty = 0),
per AS (
  SELECT l.order_id, count(*) AS lines,
         count(CASE WHEN l.finalized = 1 THEN 1 END) AS finalized_lines,
         count(CASE WHEN l.finalized = 0 OR l.finalized IS NULL THEN 1 END) AS open_lines,
         count(CASE WHEN l.received_qty >= l.ordered_qty THEN 1 END) AS fully_received_lines,
         count(CASE WHEN (l.finalized = 0 OR l.finalized IS NULL) AND z.item_id IS NOT NULL THEN 1 END) AS ready_lines
  FROM po_lines l LEFT JOIN z ON z.item_id = l.placeholder_id GROUP BY l.order_id
)
SELECT o.order_id, o.order_number, o.finalized_count,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS lines, CAST(coalesce(p.finalized_lines, 0) AS BIGINT) AS finalized_lines,
       CAST(coalesce(p.open_lines, 0) AS BIGINT) AS open_lines,
       CAST(coalesce(p.fully_received_lines, 0) AS BIGINT) AS fully_received_lines,
       CAST(coalesce(p.ready_lines, 0) AS BIGINT) AS ready_lines,
       CASE WHEN coalesce(p.open_lines, 0) > 0 THEN CAST(p.ready_lines AS DOUBLE) / p.open_lines END AS ready_share
FROM purchase_orders o LEFT JOIN per p ON p.order_id = o.order_id
