WITH m AS (
  SELECT transaction_id, any_value(upper(trim(txn_type))) AS txn_type, any_value(quantity) AS quantity,
         any_value(txn_ts) AS txn_ts
  FROM inventory_transactions GROUP BY transaction_id
)
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(txn_ts) / 86400000000) AS INTEGER) AS txn_date, txn_type,
       CAST(count(*) AS BIGINT) AS movements, CAST(sum(quantity) AS DECIMAL(28,4)) AS quantity_total
FROM m GROUP BY 1, 2
