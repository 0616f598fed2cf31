WITH s AS (
  SELECT count(*)::HUGEINT AS n, sum(execution_time)::HUGEINT AS ms,
         sum(CASE WHEN status = 500 THEN 1 ELSE 0 END)::HUGEINT AS err,
         sum(CASE WHEN execution_time > 500 THEN 1 ELSE 0 END)::HUGEINT AS sla
  FROM system_logs
  WHERE "timestamp" >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 60 MINUTE
), m AS (
  SELECT 'total_requests_60m' AS metric_name, CAST(n AS DECIMAL(20,3)) AS v FROM s
  UNION ALL
  SELECT 'error_rate_pct', CAST(coalesce((2 * 10000 * err + n) // (2 * NULLIF(n, 0)), 0) AS DECIMAL(20,3)) / 100 FROM s
  UNION ALL
  SELECT 'avg_execution_time_sec', CAST(coalesce((2 * ms + n) // (2 * NULLIF(n, 0)), 0) AS DECIMAL(20,3)) / 1000 FROM s
  UNION ALL
  SELECT 'sla_breach_rate_pct', CAST(coalesce((2 * 10000 * sla + n) // (2 * NULLIF(n, 0)), 0) AS DECIMAL(20,3)) / 100 FROM s
)
SELECT c.config_id, c.metric_name, c.comparison_operator, c.threshold_value, CAST(m.v AS DOUBLE) AS metric_value
FROM alert_threshold_config c
JOIN m ON m.metric_name = c.metric_name
WHERE (c.comparison_operator = '>' AND m.v > c.threshold_value)
   OR (c.comparison_operator = '>=' AND m.v >= c.threshold_value)
   OR (c.comparison_operator = '=' AND m.v = c.threshold_value)
   OR (c.comparison_operator = '<' AND m.v < c.threshold_value)
   OR (c.comparison_operator = '<=' AND m.v <= c.threshold_value)
ORDER BY c.config_id
