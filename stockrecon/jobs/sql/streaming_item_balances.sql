WITH m AS (
  SELECT transaction_id, arg_min(item_id, recorded_ts) FILTER (item_id IS NOT NULL) AS item_id,
         upper(trim(arg_min(txn_type, recorded_ts) FILTER (txn_type IS NOT NULL))) AS t,
         arg_min(quantity, recorded_ts) FILTER (quantity IS NOT NULL) AS q,
         arg_min(txn_ts, recorded_ts) FILTER (txn_ts IS NOT NULL) AS txn_ts
  FROM inventory_transactions GROUP BY transaction_id
)
SELECT item_id,
       CAST(sum(CASE WHEN t IN ('RECEIVE', 'RETURN', 'ADJUST') THEN coalesce(q, 0)
                     WHEN t IN ('ISSUE', 'CUT') THEN -coalesce(q, 0) ELSE 0 END) AS DECIMAL(28,4)) AS net_change,
       CAST(count(*) AS BIGINT) AS movements, max(txn_ts) AS last_txn_ts
FROM m WHERE item_id IS NOT NULL GROUP BY item_id
