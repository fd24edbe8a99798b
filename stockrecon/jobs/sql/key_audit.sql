SELECT 'purchase_orders' AS table_name, 'order_id' AS key_column, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_keys, CAST(count(*) - count(order_id) AS BIGINT) AS null_keys
FROM purchase_orders
UNION ALL SELECT 'po_lines', 'line_id', count(*), count(DISTINCT line_id), count(*) - count(line_id) FROM po_lines
UNION ALL SELECT 'inventory_items', 'item_id', count(*), count(DISTINCT item_id), count(*) - count(item_id) FROM inventory_items
UNION ALL SELECT 'inventory_transactions', 'transaction_id', count(*), count(DISTINCT transaction_id),
                 count(*) - count(transaction_id) FROM inventory_transactions
UNION ALL SELECT 'run_log', 'log_id', count(*), count(DISTINCT log_id), count(*) - count(log_id) FROM run_log
