SELECT l.finalized, CASE WHEN l.finalized = 1 THEN 'Finalized' ELSE 'Not Finalized' END AS label,
       CAST(count(*) AS BIGINT) AS lines
FROM inventory_items i JOIN po_lines l ON l.placeholder_id = i.item_id
WHERE i.item_qty = 0 GROUP BY l.finalized
