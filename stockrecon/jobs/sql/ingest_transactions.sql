WITH m AS (
  SELECT transaction_id, arg_min(item_id, recorded_ts) FILTER (item_id IS NOT NULL) AS item_id,
         arg_min(line_id, recorded_ts) FILTER (line_id IS NOT NULL) AS line_id,
         upper(trim(arg_min(txn_type, recorded_ts) FILTER (txn_type IS NOT NULL))) AS txn_type,
         arg_min(quantity, recorded_ts) FILTER (quantity IS NOT NULL) AS quantity,
         arg_min(txn_ts, recorded_ts) FILTER (txn_ts IS NOT NULL) AS txn_ts,
         min(recorded_ts) AS first_recorded_ts, CAST(count(*) AS BIGINT) AS copies,
         arg_min(user_code, recorded_ts) FILTER (user_code IS NOT NULL) AS user_code,
         arg_min(memo, recorded_ts) FILTER (memo IS NOT NULL) AS memo
  FROM inventory_transactions GROUP BY transaction_id
)
SELECT transaction_id, item_id, line_id, txn_type, quantity, txn_ts, first_recorded_ts, copies,
       epoch_us(first_recorded_ts) - epoch_us(txn_ts) > 3600000000 AS late, user_code, memo
FROM m
