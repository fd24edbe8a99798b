WITH i AS (
  SELECT shape_id, grade_id, size_id, trim(dimension, E' \t\r\n') AS dimension,
         sum(item_qty) FILTER (on_order IS DISTINCT FROM 1) AS stock, sum(item_qty) FILTER (on_order = 1) AS tracked
  FROM inventory_items GROUP BY ALL
), l AS (
  SELECT shape_id, grade_id, size_id, trim(dimension, E' \t\r\n') AS dimension,
         sum(ordered_qty - coalesce(received_qty, 0)) FILTER (finalized IS DISTINCT FROM 1 AND ordered_qty > coalesce(received_qty, 0)) AS open,
         sum(ordered_qty - coalesce(received_qty, 0)) FILTER (finalized = 1 AND ordered_qty > coalesce(received_qty, 0)) AS done
  FROM po_lines GROUP BY ALL
), j AS (
  SELECT coalesce(i.shape_id, l.shape_id) AS shape_id, coalesce(i.grade_id, l.grade_id) AS grade_id,
         coalesce(i.size_id, l.size_id) AS size_id, coalesce(i.dimension, l.dimension) AS dimension,
         coalesce(stock, 0) AS stock, coalesce(tracked, 0) AS tracked, coalesce(open, 0) AS open, coalesce(done, 0) AS done
  FROM i FULL JOIN l ON (i.shape_id, i.grade_id, i.size_id, i.dimension) IS NOT DISTINCT FROM (l.shape_id, l.grade_id, l.size_id, l.dimension)
)
SELECT shape_id, grade_id, size_id, dimension, CAST(stock AS DECIMAL(28,4)) AS stock_qty, CAST(tracked AS DECIMAL(28,4)) AS tracked_qty,
       CAST(open AS DECIMAL(28,4)) AS open_remaining, CAST(done AS DECIMAL(28,4)) AS finalized_remaining,
       CAST(open + done - tracked AS DECIMAL(28,4)) AS untracked
FROM j
