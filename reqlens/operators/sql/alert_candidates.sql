WITH s AS (
  SELECT count(*)::HUGEINT AS n, sum(execution_time)::HUGEINT AS ms,
         sum(CASE WHEN status = 500 THEN 1 ELSE 0 END)::HUGEINT AS err,
         sum(CASE WHEN execution_time > 500 THEN 1 ELSE 0 END)::HUGEINT AS sla
  FROM system_logs
  WHERE "timestamp" >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 60 MINUTE
), m AS (
  -- rounded measures in hundredths (rates) and thousandths (mean seconds)
  SELECT n,
         coalesce((2 * 10000 * err + n) // (2 * NULLIF(n, 0)), 0) AS err_c,
         coalesce((2 * ms + n) // (2 * NULLIF(n, 0)), 0) AS avg_m,
         coalesce((2 * 10000 * sla + n) // (2 * NULLIF(n, 0)), 0) AS sla_c
  FROM s
), c AS (
  SELECT 'no_traffic_last_60m' AS metric_name, n = 0 AS fires, CAST(0 AS DECIMAL(10,2)) AS metric_value, 'INFO' AS severity FROM m
  UNION ALL
  SELECT 'error_rate_pct', n > 0 AND err_c > 500, CAST(err_c / 100 AS DECIMAL(10,2)), 'HIGH' FROM m
  UNION ALL
  SELECT 'avg_execution_time_sec', n > 0 AND avg_m > 1000, CAST(((avg_m + 5) // 10) / 100 AS DECIMAL(10,2)), 'HIGH' FROM m
  UNION ALL
  SELECT 'sla_breach_rate_pct', n > 0 AND sla_c > 1000, CAST(sla_c / 100 AS DECIMAL(10,2)), 'MEDIUM' FROM m
)
SELECT CAST(NULL AS VARCHAR) AS endpoint, metric_name, metric_value, severity
FROM c
WHERE fires
  AND NOT EXISTS (
    SELECT 1 FROM alerts a
    WHERE a.metric_name = c.metric_name
      AND a.alert_time >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 10 MINUTE
  )
