SELECT g.item_id, g.lines, g.open_lines, g.first_line_id, i.item_id IS NOT NULL AS "exists", i.item_qty
FROM (SELECT placeholder_id AS item_id, CAST(count(*) AS BIGINT) AS lines,
             CAST(count(CASE WHEN finalized = 0 OR finalized IS NULL THEN 1 END) AS BIGINT) AS open_lines,
             min(line_id) AS first_line_id
      FROM po_lines WHERE placeholder_id IS NOT NULL GROUP BY placeholder_id HAVING count(*) >= 2) g
LEFT JOIN inventory_items i ON i.item_id = g.item_id
