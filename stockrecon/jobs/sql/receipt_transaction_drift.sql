WITH m AS (
  SELECT transaction_id, any_value(line_id) AS line_id, any_value(upper(trim(txn_type))) AS txn_type,
         any_value(quantity) AS quantity
  FROM inventory_transactions GROUP BY transaction_id
), r AS (
  SELECT line_id, count(*) AS receipts, coalesce(sum(quantity), 0) AS receipt_total
  FROM m WHERE txn_type = 'RECEIVE' AND line_id IS NOT NULL GROUP BY line_id
), j AS (
  SELECT coalesce(r.line_id, l.line_id) AS line_id, l.line_id IS NOT NULL AS line_exists, l.received_qty,
         coalesce(r.receipts, 0) AS receipts, CAST(coalesce(r.receipt_total, 0) AS DECIMAL(28,4)) AS receipt_total,
         r.line_id IS NOT NULL AS has_receipts
  FROM r FULL OUTER JOIN po_lines l ON l.line_id = r.line_id
)
SELECT line_id, line_exists, received_qty, CAST(receipts AS BIGINT) AS receipts, receipt_total,
       CAST(receipt_total - coalesce(received_qty, 0) AS DECIMAL(29,4)) AS difference
FROM j
WHERE (has_receipts OR received_qty > 0) AND (NOT line_exists OR receipt_total <> coalesce(received_qty, 0))
