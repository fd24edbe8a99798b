WITH k AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_name, line_no ORDER BY log_id) AS rn FROM run_log) WHERE rn = 1
), t AS (
  SELECT run_name, line_no, logged_at, level, message,
    CASE WHEN regexp_matches(message, '(^| )po=') THEN regexp_extract(message, '(?:^| )po=([^ ]*)', 1) END AS po,
    CASE WHEN regexp_matches(message, '(^| )line=') THEN regexp_extract(message, '(?:^| )line=([^ ]*)', 1) END AS line,
    CASE WHEN regexp_matches(message, '(^| )item=') THEN regexp_extract(message, '(?:^| )item=([^ ]*)', 1) END AS item,
    CASE WHEN regexp_matches(message, '(^| )new_item=') THEN regexp_extract(message, '(?:^| )new_item=([^ ]*)', 1) END AS new_item,
    CASE WHEN regexp_matches(message, '(^| )reason=') THEN regexp_extract(message, '(?:^| )reason=([^ ]*)', 1) END AS reason,
    CASE WHEN regexp_matches(message, '(^| )status=') THEN regexp_extract(message, '(?:^| )status=([^ ]*)', 1) END AS status,
    CASE WHEN regexp_matches(message, '(^| )mode=') THEN regexp_extract(message, '(?:^| )mode=([^ ]*)', 1) END AS mode,
    CASE WHEN regexp_matches(message, '(^| )policy=') THEN regexp_extract(message, '(?:^| )policy=([^ ]*)', 1) END AS policy
  FROM k
)
SELECT run_name, line_no, logged_at, level,
  CASE WHEN split_part(message, ' ', 1) IN ('START', 'CANDIDATES', 'FINALIZED', 'SKIPPED', 'VERIFY', 'REOPENED',
       'COMMIT', 'ROLLBACK', 'END') THEN split_part(message, ' ', 1) END AS event,
  po AS order_number,
  CASE WHEN regexp_matches(line, '^[0-9]+$') THEN TRY_CAST(line AS BIGINT) END AS line_id,
  CASE WHEN regexp_matches(coalesce(item, new_item), '^[0-9]+$') THEN TRY_CAST(coalesce(item, new_item) AS BIGINT) END AS item_id,
  reason, status, mode, policy
FROM t
