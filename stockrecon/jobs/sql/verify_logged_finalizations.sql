WITH k AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_name, line_no ORDER BY log_id) AS rn FROM run_log) WHERE rn = 1
), committed AS (
  SELECT DISTINCT run_name FROM k WHERE starts_with(message, 'COMMIT')
), f AS (
  SELECT k.run_name,
    CASE WHEN regexp_matches(message, '(^| )line=') THEN regexp_extract(message, '(?:^| )line=([^ ]*)', 1) END AS lv,
    CASE WHEN regexp_matches(message, '(^| )item=') THEN regexp_extract(message, '(?:^| )item=([^ ]*)', 1) END AS iv
  FROM k JOIN committed c ON c.run_name = k.run_name WHERE starts_with(message, 'FINALIZED ')
), p AS (
  SELECT TRY_CAST(lv AS BIGINT) AS line_id, TRY_CAST(iv AS BIGINT) AS item_id, run_name FROM f
  WHERE regexp_matches(lv, '^[0-9]+$') AND regexp_matches(iv, '^[0-9]+$')
), g AS (
  SELECT line_id, item_id, count(DISTINCT run_name) AS runs FROM p
  WHERE line_id IS NOT NULL AND item_id IS NOT NULL GROUP BY line_id, item_id
)
SELECT g.line_id, g.item_id, CAST(g.runs AS BIGINT) AS runs,
  CASE WHEN l.line_id IS NULL OR l.finalized IS DISTINCT FROM 1 OR l.placeholder_id IS NOT NULL THEN 'not_finalized'
       WHEN i.item_id IS NOT NULL THEN 'placeholder_remains' ELSE 'ok' END AS status
FROM g LEFT JOIN po_lines l ON l.line_id = g.line_id LEFT JOIN inventory_items i ON i.item_id = g.item_id
