SELECT o.order_number, CAST(count(*) AS BIGINT) AS candidates, CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders
FROM inventory_items i JOIN po_lines l ON l.placeholder_id = i.item_id
JOIN purchase_orders o ON o.order_id = l.order_id
WHERE i.item_qty = 0 AND (l.finalized = 0 OR l.finalized IS NULL)
GROUP BY o.order_number
