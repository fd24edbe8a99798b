SELECT CASE WHEN l.received_qty >= l.ordered_qty THEN 'Fully Received'
            WHEN l.received_qty > 0 THEN 'Partially Received' ELSE 'Not Received' END AS receive_status,
       CAST(count(*) AS BIGINT) AS lines
FROM inventory_items i JOIN po_lines l ON l.placeholder_id = i.item_id
WHERE i.item_qty = 0 AND (l.finalized = 0 OR l.finalized IS NULL)
GROUP BY 1
