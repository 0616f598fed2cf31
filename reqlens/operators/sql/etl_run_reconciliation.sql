WITH runs AS (
  SELECT run_id FROM etl_metrics
  UNION SELECT etl_run_id FROM system_logs WHERE etl_run_id IS NOT NULL
  UNION SELECT etl_run_id FROM system_logs_archive WHERE etl_run_id IS NOT NULL
  UNION SELECT etl_run_id FROM rejected_logs WHERE etl_run_id IS NOT NULL
), ids AS (
  SELECT etl_run_id AS run_id, count(DISTINCT id) AS loaded_ids
  FROM (SELECT etl_run_id, id FROM system_logs UNION ALL SELECT etl_run_id, id FROM system_logs_archive)
  WHERE etl_run_id IS NOT NULL
  GROUP BY 1
), live AS (
  SELECT etl_run_id AS run_id, count(*) AS live_rows FROM system_logs WHERE etl_run_id IS NOT NULL GROUP BY 1
), q AS (
  SELECT etl_run_id AS run_id, count(*) AS quarantined FROM rejected_logs WHERE etl_run_id IS NOT NULL GROUP BY 1
)
SELECT r.run_id,
       e.run_id IS NOT NULL AS in_audit,
       e.total_rows, e.inserted_rows, e.rejected_rows,
       CAST(coalesce(ids.loaded_ids, 0) AS BIGINT) AS loaded_ids,
       CAST(coalesce(live.live_rows, 0) AS BIGINT) AS live_rows,
       CAST(coalesce(q.quarantined, 0) AS BIGINT) AS quarantined,
       CASE WHEN e.run_id IS NOT NULL THEN e.total_rows = e.inserted_rows + e.rejected_rows END AS audit_balanced,
       CASE WHEN e.run_id IS NOT NULL THEN e.inserted_rows = coalesce(ids.loaded_ids, 0) END AS inserted_matches,
       CASE WHEN e.run_id IS NOT NULL THEN e.rejected_rows = coalesce(q.quarantined, 0) END AS rejected_matches
FROM runs r
LEFT JOIN etl_metrics e ON e.run_id = r.run_id
LEFT JOIN ids ON ids.run_id = r.run_id
LEFT JOIN live ON live.run_id = r.run_id
LEFT JOIN q ON q.run_id = r.run_id
ORDER BY r.run_id
