WITH m AS (
  SELECT transaction_id, arg_min(line_id, recorded_ts) FILTER (line_id IS NOT NULL) AS line_id,
         arg_min(upper(trim(txn_type, E' \t\r\n')), recorded_ts) FILTER (txn_type IS NOT NULL) AS txn_type,
         arg_min(quantity, recorded_ts) FILTER (quantity IS NOT NULL) AS quantity,
         arg_min(txn_ts, recorded_ts) FILTER (txn_ts IS NOT NULL) AS txn_ts
  FROM inventory_transactions GROUP BY transaction_id
), r AS (
  SELECT line_id, txn_ts, sum(coalesce(quantity, 0)) OVER (PARTITION BY line_id ORDER BY txn_ts, transaction_id ROWS UNBOUNDED PRECEDING) AS total
  FROM m WHERE txn_type = 'RECEIVE'
), f AS (
  SELECT l.line_id, l.order_id, l.finalized, min(r.txn_ts) AS received_at
  FROM po_lines l JOIN r ON r.line_id = l.line_id AND r.total >= l.ordered_qty GROUP BY ALL
), k AS (
  SELECT * FROM run_log WHERE run_name IN (SELECT run_name FROM run_log WHERE starts_with(message, 'COMMIT'))
), g AS (
  SELECT TRY_CAST(regexp_extract(message, 'line=([0-9]+) ', 1) AS BIGINT) AS line_id, max(logged_at) AS logged_at
  FROM k WHERE starts_with(message, 'FINALIZED ') GROUP BY 1
)
SELECT f.line_id, f.order_id, f.finalized, f.received_at, CASE WHEN f.finalized = 1 THEN g.logged_at END AS finalized_at,
       CASE WHEN f.finalized = 1 THEN CAST(floor((epoch_us(g.logged_at) - epoch_us(f.received_at)) / 1000000) AS BIGINT) END AS wait_seconds
FROM f LEFT JOIN g ON g.line_id = f.line_id
