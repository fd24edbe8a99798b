SELECT o.order_number, count(*) AS open_lines FROM po_lines l
JOIN purchase_orders o ON o.order_id = l.order_id
WHERE (l.finalized = 0 OR l.finalized IS NULL) AND o.finalized_count >= 1
GROUP BY o.order_number
