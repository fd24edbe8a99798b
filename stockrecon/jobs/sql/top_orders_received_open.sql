SELECT c.order_id, o.order_number, o.finalized_count, c.received_open_lines
FROM (SELECT order_id, CAST(count(*) AS BIGINT) AS received_open_lines FROM po_lines
      WHERE received_qty > 0 AND finalized = 0 GROUP BY order_id) c
JOIN purchase_orders o ON o.order_id = c.order_id
ORDER BY c.received_open_lines DESC, c.order_id ASC LIMIT 10
