SELECT transaction_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT recorded_ts) AS BIGINT) AS recorded_times,
       min(recorded_ts) AS first_recorded_ts, max(recorded_ts) AS last_recorded_ts, any_value(txn_type) AS txn_type
FROM inventory_transactions GROUP BY transaction_id HAVING count(*) >= 2
