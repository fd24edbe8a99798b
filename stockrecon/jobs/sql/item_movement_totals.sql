WITH m AS (
  SELECT transaction_id, any_value(item_id) AS item_id, any_value(upper(trim(txn_type))) AS txn_type,
         any_value(quantity) AS quantity, any_value(txn_ts) AS txn_ts
  FROM inventory_transactions GROUP BY transaction_id
)
SELECT item_id, txn_type, CAST(count(*) AS BIGINT) AS movements, CAST(sum(quantity) AS DECIMAL(28,4)) AS quantity_total,
       min(txn_ts) AS first_txn_ts, max(txn_ts) AS last_txn_ts
FROM m GROUP BY item_id, txn_type
