SELECT o.order_id, o.order_number, o.finalized_count AS stored,
       CAST(count(l.line_id) AS BIGINT) AS total_lines,
       CAST(count(CASE WHEN l.finalized = 1 THEN 1 END) AS BIGINT) AS actual_finalized,
       coalesce(o.finalized_count = count(CASE WHEN l.finalized = 1 THEN 1 END), false) AS matches
FROM purchase_orders o LEFT JOIN po_lines l ON l.order_id = o.order_id
GROUP BY o.order_id, o.order_number, o.finalized_count
