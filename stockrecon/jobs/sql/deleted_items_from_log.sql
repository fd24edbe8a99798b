WITH k AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_name, line_no ORDER BY log_id) AS rn FROM run_log) WHERE rn = 1
), f AS (
  SELECT run_name, regexp_extract(message, '(?:^| )item=([^ ]*)', 1) AS v
  FROM k WHERE starts_with(message, 'FINALIZED ') AND regexp_matches(message, '(^| )item=')
), ids AS (
  SELECT run_name, TRY_CAST(v AS BIGINT) AS item_id FROM f WHERE regexp_matches(v, '^[0-9]+$')
)
SELECT x.item_id, CAST(count(*) AS BIGINT) AS mentions, CAST(count(DISTINCT x.run_name) AS BIGINT) AS runs,
       any_value(i.item_id) IS NOT NULL AS "exists", any_value(i.item_qty) AS item_qty, any_value(i.on_order) AS on_order
FROM ids x LEFT JOIN inventory_items i ON i.item_id = x.item_id
WHERE x.item_id IS NOT NULL GROUP BY x.item_id
