SELECT CAST(count(*) AS BIGINT) AS linked_lines, CAST(count(DISTINCT i.item_id) AS BIGINT) AS distinct_items
FROM po_lines l JOIN inventory_items i ON l.placeholder_id = i.item_id
WHERE l.received_qty > 0 AND l.finalized = 0
