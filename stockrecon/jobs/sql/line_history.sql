WITH m AS (
  SELECT transaction_id, arg_min(line_id, recorded_ts) FILTER (line_id IS NOT NULL) AS line_id,
         arg_min(upper(trim(txn_type, E' \t\r\n')), recorded_ts) FILTER (txn_type IS NOT NULL) AS txn_type,
         arg_min(quantity, recorded_ts) FILTER (quantity IS NOT NULL) AS quantity,
         arg_min(txn_ts, recorded_ts) FILTER (txn_ts IS NOT NULL) AS txn_ts
  FROM inventory_transactions GROUP BY transaction_id
), runs AS (
  SELECT run_name, min(logged_at) AS run_at FROM run_log GROUP BY run_name HAVING bool_or(starts_with(message, 'COMMIT'))
), told AS (
  SELECT DISTINCT run_name, run_at, lower(split_part(message, ' ', 1)) AS event,
         TRY_CAST(regexp_extract(message, ' line=([0-9]+) ', 1) AS BIGINT) AS line_id
  FROM run_log JOIN runs USING (run_name)
  WHERE run_at IS NOT NULL AND regexp_matches(message, '^(FINALIZED|REOPENED|SKIPPED) ')
), events AS (
  SELECT line_id, 'entered' AS event, created_at AS event_at, NULL AS transaction_id, NULL AS run_name, NULL AS quantity
  FROM po_lines JOIN purchase_orders USING (order_id) WHERE created_at IS NOT NULL
  UNION ALL
  SELECT line_id, 'received', txn_ts, transaction_id, NULL, quantity FROM m WHERE txn_type = 'RECEIVE'
  UNION ALL
  SELECT line_id, event, run_at, NULL, run_name, NULL FROM told
)
SELECT line_id, row_number() OVER w AS seq, event, event_at, transaction_id, run_name, CAST(quantity AS DECIMAL(18, 4)) AS quantity,
       CAST(coalesce(sum(quantity) OVER (w ROWS UNBOUNDED PRECEDING), 0) AS DECIMAL(28, 4)) AS received_so_far
FROM events WHERE line_id IN (SELECT line_id FROM po_lines)
WINDOW w AS (PARTITION BY line_id ORDER BY event_at, event, transaction_id, run_name)
