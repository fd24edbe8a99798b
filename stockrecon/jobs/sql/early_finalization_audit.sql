WITH m AS (
  SELECT transaction_id, arg_min(line_id, recorded_ts) FILTER (line_id IS NOT NULL) AS line_id,
         arg_min(upper(trim(txn_type, E' \t\r\n')), recorded_ts) FILTER (txn_type IS NOT NULL) AS txn_type,
         arg_min(quantity, recorded_ts) FILTER (quantity IS NOT NULL) AS quantity,
         arg_min(txn_ts, recorded_ts) FILTER (txn_ts IS NOT NULL) AS txn_ts
  FROM inventory_transactions GROUP BY transaction_id
), runs AS (
  SELECT run_name, min(logged_at) AS run_at FROM run_log GROUP BY run_name HAVING bool_or(starts_with(message, 'COMMIT'))
), closed AS (
  SELECT DISTINCT run_name, run_at, TRY_CAST(regexp_extract(message, ' line=([0-9]+) ', 1) AS BIGINT) AS line_id
  FROM run_log JOIN runs USING (run_name) WHERE run_at IS NOT NULL AND starts_with(message, 'FINALIZED ')
), sums AS (
  SELECT c.run_name, l.line_id, l.order_id, c.run_at, l.ordered_qty, l.finalized,
         coalesce(sum(m.quantity) FILTER (m.txn_ts <= c.run_at), 0) AS received_then,
         coalesce(sum(m.quantity) FILTER (m.txn_ts > c.run_at), 0) AS received_since
  FROM closed c JOIN po_lines l USING (line_id) LEFT JOIN m ON m.line_id = l.line_id AND m.txn_type = 'RECEIVE'
  GROUP BY ALL
)
SELECT run_name, line_id, order_id, run_at, ordered_qty, CAST(received_then AS DECIMAL(28, 4)) AS received_then,
       CAST(ordered_qty - received_then AS DECIMAL(29, 4)) AS missing_then, CAST(received_since AS DECIMAL(28, 4)) AS received_since, finalized
FROM sums WHERE ordered_qty > received_then
