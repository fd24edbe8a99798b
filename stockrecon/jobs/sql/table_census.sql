SELECT 'purchase_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM purchase_orders
UNION ALL SELECT 'po_lines', count(*) FROM po_lines
UNION ALL SELECT 'inventory_items', count(*) FROM inventory_items
UNION ALL SELECT 'inventory_transactions', count(*) FROM inventory_transactions
UNION ALL SELECT 'run_log', count(*) FROM run_log
