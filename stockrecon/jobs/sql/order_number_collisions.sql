SELECT order_number, CAST(count(*) AS BIGINT) AS orders, min(order_id) AS min_order_id, max(order_id) AS max_order_id
FROM purchase_orders WHERE order_number IS NOT NULL GROUP BY order_number HAVING count(*) >= 2
