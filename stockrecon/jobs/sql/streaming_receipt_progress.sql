WITH r AS (
  SELECT transaction_id, any_value(line_id) AS line_id, any_value(quantity) AS quantity
  FROM inventory_transactions WHERE upper(trim(txn_type)) = 'RECEIVE' AND line_id IS NOT NULL
  GROUP BY transaction_id
)
SELECT l.line_id, l.order_id, l.ordered_qty, CAST(sum(r.quantity) AS DECIMAL(28,4)) AS streamed_received,
       CAST(count(*) AS BIGINT) AS receipts,
       CASE WHEN l.ordered_qty IS NOT NULL AND sum(r.quantity) >= l.ordered_qty THEN 'complete' ELSE 'partial' END AS status
FROM r JOIN po_lines l ON l.line_id = r.line_id
GROUP BY l.line_id, l.order_id, l.ordered_qty
