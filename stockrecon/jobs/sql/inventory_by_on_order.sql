SELECT CAST(count(CASE WHEN on_order = 1 THEN 1 END) AS BIGINT) AS on_order_items,
       CAST(count(CASE WHEN on_order = 0 THEN 1 END) AS BIGINT) AS stock_items
FROM inventory_items
