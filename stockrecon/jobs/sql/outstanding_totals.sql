SELECT 'reopen_candidates' AS scope, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(l.ordered_qty - l.received_qty), 0) AS DECIMAL(29,4)) AS remaining_total
FROM po_lines l JOIN purchase_orders o ON o.order_id = l.order_id
WHERE l.finalized = 1 AND l.received_qty > 0 AND l.received_qty < l.ordered_qty AND l.placeholder_id IS NULL
UNION ALL
SELECT 'finalized_partial', count(*), CAST(coalesce(sum(l.ordered_qty - l.received_qty), 0) AS DECIMAL(29,4))
FROM po_lines l JOIN purchase_orders o ON o.order_id = l.order_id
WHERE l.finalized = 1 AND l.received_qty > 0 AND l.received_qty < l.ordered_qty
