SELECT on_order, CASE WHEN on_order = 1 THEN 'placeholder' ELSE 'stock' END AS label, CAST(count(*) AS BIGINT) AS items
FROM inventory_items WHERE item_qty = 0 GROUP BY on_order
