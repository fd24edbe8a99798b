WITH l AS (
  SELECT order_id, ordered_qty - coalesce(received_qty, 0) AS out_qty, coalesce(received_qty, 0) > 0 AS some
  FROM po_lines
  WHERE (finalized = 0 OR finalized IS NULL) AND ordered_qty > coalesce(received_qty, 0)
)
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch_us(o.created_at) / 86400000000) AS INTEGER)) AS DATE) AS order_month,
       CAST(count(*) AS BIGINT) AS open_lines,
       CAST(count(CASE WHEN NOT l.some THEN 1 END) AS BIGINT) AS not_received_lines,
       CAST(count(CASE WHEN l.some THEN 1 END) AS BIGINT) AS partly_received_lines,
       CAST(sum(l.out_qty) AS DECIMAL(29,4)) AS outstanding_qty
FROM l JOIN purchase_orders o ON o.order_id = l.order_id
GROUP BY 1
