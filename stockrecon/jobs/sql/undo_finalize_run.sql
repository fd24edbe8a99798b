WITH entries AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(message, '(^| )line=([0-9]+)( |$)', 2) AS BIGINT) AS line_id,
         TRY_CAST(regexp_extract(message, '(^| )item=([0-9]+)( |$)', 2) AS BIGINT) AS item_id
  FROM run_log
  WHERE message LIKE 'FINALIZED %' AND regexp_matches(message, ' item_qty=-?[0-9]+\.[0-9]{4}( |$)')
    AND run_name IN (SELECT run_name FROM run_log WHERE message LIKE 'COMMIT%')
), judged AS (
  SELECT e.line_id, e.item_id, l.order_id, l.finalized, l.placeholder_id,
         CASE WHEN count(*) OVER (PARTITION BY e.line_id) > 1 THEN 'ambiguous'
              WHEN l.finalized = 1 AND l.placeholder_id IS NULL THEN if(i.item_id IS NULL, 'undone', 'item_exists')
              ELSE 'line_changed' END AS outcome
  FROM entries e LEFT JOIN po_lines l USING (line_id) LEFT JOIN inventory_items i ON i.item_id = e.item_id
  WHERE e.line_id IS NOT NULL AND e.item_id IS NOT NULL
)
SELECT line_id, item_id, outcome, CAST(if(outcome = 'undone', 0, finalized) AS TINYINT) AS finalized,
       if(outcome = 'undone', item_id, placeholder_id) AS placeholder_id,
       CAST(finalized_count - (SELECT count(*) FROM judged u WHERE u.outcome = 'undone' AND u.order_id = j.order_id) AS BIGINT)
         AS finalized_count
FROM judged j LEFT JOIN purchase_orders o USING (order_id)
