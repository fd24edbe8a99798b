SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM inventory_items WHERE item_qty = 0) AS zero_items,
  (SELECT CAST(count(*) AS BIGINT) FROM inventory_items i JOIN po_lines l ON l.placeholder_id = i.item_id
    WHERE i.item_qty = 0) AS zero_item_links,
  (SELECT CAST(count(*) AS BIGINT) FROM inventory_items i JOIN po_lines l ON l.placeholder_id = i.item_id
    WHERE i.item_qty = 0 AND (l.finalized = 0 OR l.finalized IS NULL)) AS open_zero_item_links
