WITH m AS (
  SELECT transaction_id, any_value(upper(trim(txn_type))) AS txn_type, any_value(txn_ts) AS txn_ts,
         min(recorded_ts) AS recorded_ts
  FROM inventory_transactions GROUP BY transaction_id
), d AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(txn_ts) / 86400000000) AS INTEGER) AS txn_date, txn_type,
         epoch_us(recorded_ts) - epoch_us(txn_ts) AS delay
  FROM m
)
SELECT txn_date, txn_type, CAST(count(*) AS BIGINT) AS movements,
       CAST(count(CASE WHEN delay > 3600000000 THEN 1 END) AS BIGINT) AS late,
       CAST(count(CASE WHEN delay > 7 * 86400000000 THEN 1 END) AS BIGINT) AS very_late,
       CAST(count(CASE WHEN delay < 0 THEN 1 END) AS BIGINT) AS early,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY txn_date, txn_type
