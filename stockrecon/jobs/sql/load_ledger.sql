WITH k AS (
  SELECT 'purchase_orders' AS table_name, order_id AS k, count(*) AS n FROM purchase_orders GROUP BY order_id
  UNION ALL SELECT 'po_lines', line_id, count(*) FROM po_lines GROUP BY line_id
  UNION ALL SELECT 'inventory_items', item_id, count(*) FROM inventory_items GROUP BY item_id
), t AS (
  SELECT table_name, sum(n) AS rows_read, coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS null_keys,
         coalesce(sum(CASE WHEN k IS NOT NULL AND n > 1 THEN n END), 0) AS repeated_key_rows
  FROM k GROUP BY table_name
)
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(null_keys AS BIGINT) AS null_keys,
       CAST(repeated_key_rows AS BIGINT) AS repeated_key_rows,
       CAST(rows_read - null_keys - repeated_key_rows AS BIGINT) AS rows_loaded
FROM t
