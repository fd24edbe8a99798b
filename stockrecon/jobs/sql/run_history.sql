WITH k AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_name, line_no ORDER BY log_id) AS rn FROM run_log) WHERE rn = 1
), s AS (
  SELECT run_name, arg_min(message, line_no) AS msg FROM k WHERE starts_with(message, 'START ') GROUP BY run_name
), c AS (
  SELECT run_name, arg_min(message, line_no) AS msg FROM k WHERE starts_with(message, 'CANDIDATES ') GROUP BY run_name
), a AS (
  SELECT run_name, min(logged_at) AS started_at,
    count(CASE WHEN starts_with(message, 'FINALIZED ') THEN 1 END) AS finalized,
    count(CASE WHEN starts_with(message, 'REOPENED ') THEN 1 END) AS reopened,
    count(CASE WHEN starts_with(message, 'SKIPPED ') THEN 1 END) AS skipped,
    count(CASE WHEN starts_with(message, 'VERIFY ') AND NOT contains(message, 'status=ok') THEN 1 END) AS verify_failed,
    bool_or(starts_with(message, 'COMMIT')) AS has_commit, bool_or(starts_with(message, 'ROLLBACK')) AS has_rollback,
    bool_or(starts_with(message, 'END')) AS has_end
  FROM k GROUP BY run_name
)
SELECT a.run_name,
  CASE WHEN contains(s.msg, 'mode=') THEN regexp_extract(s.msg, 'mode=([^ ]*)', 1) END AS mode,
  CASE WHEN contains(s.msg, 'policy=') THEN regexp_extract(s.msg, 'policy=([^ ]*)', 1) END AS policy,
  CASE WHEN contains(s.msg, 'dry_run=') THEN regexp_extract(s.msg, 'dry_run=([^ ]*)', 1) END AS dry_run,
  a.started_at,
  CASE WHEN regexp_matches(regexp_extract(c.msg, 'found=([0-9]*)', 1), '^[0-9]+$')
       THEN TRY_CAST(regexp_extract(c.msg, 'found=([0-9]*)', 1) AS BIGINT) END AS found,
  CAST(a.finalized AS BIGINT) AS finalized, CAST(a.reopened AS BIGINT) AS reopened, CAST(a.skipped AS BIGINT) AS skipped,
  CAST(a.verify_failed AS BIGINT) AS verify_failed,
  CASE WHEN a.has_commit THEN 'committed' WHEN a.has_rollback THEN 'rolled_back' WHEN a.has_end THEN 'dry_run'
       ELSE 'stopped' END AS outcome
FROM a LEFT JOIN s ON s.run_name = a.run_name LEFT JOIN c ON c.run_name = a.run_name
