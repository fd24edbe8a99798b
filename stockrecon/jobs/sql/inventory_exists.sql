WITH ids AS (
  SELECT item_id FROM inventory_transactions UNION SELECT placeholder_id FROM po_lines
)
SELECT item_id, item_id IN (SELECT item_id FROM inventory_items) AS exists, coalesce(l.n, 0) AS linked_lines, coalesce(m.n, 0) AS movements
FROM ids LEFT JOIN (SELECT placeholder_id AS item_id, count(*) AS n FROM po_lines GROUP BY 1) l USING (item_id)
LEFT JOIN (SELECT item_id, count(DISTINCT transaction_id) AS n FROM inventory_transactions GROUP BY 1) m USING (item_id)
WHERE item_id IS NOT NULL
