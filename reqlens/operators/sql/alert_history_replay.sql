WITH RECURSIVE steps AS (
  SELECT k, TIMESTAMP '2025-08-01 00:10:00' + k * INTERVAL 10 MINUTE AS t
  FROM range(0, 22032) r(k)
), w AS (
  SELECT s.k, count(l.id)::HUGEINT AS n, coalesce(sum(l.execution_time), 0)::HUGEINT AS ms,
         coalesce(sum(CASE WHEN l.status = 500 THEN 1 ELSE 0 END), 0)::HUGEINT AS err,
         coalesce(sum(CASE WHEN l.execution_time > 500 THEN 1 ELSE 0 END), 0)::HUGEINT AS sla
  FROM steps s
  LEFT JOIN system_logs l ON l."timestamp" >= s.t - INTERVAL 60 MINUTE AND l."timestamp" < s.t
  GROUP BY s.k
), m AS (
  SELECT k, n,
         coalesce((2 * 10000 * err + n) // (2 * NULLIF(n, 0)), 0) AS err_c,
         coalesce((2 * ms + n) // (2 * NULLIF(n, 0)), 0) AS avg_m,
         coalesce((2 * 10000 * sla + n) // (2 * NULLIF(n, 0)), 0) AS sla_c
  FROM w
), f AS (
  SELECT k, 'no_traffic_last_60m' AS metric_name, n = 0 AS fires, CAST(0 AS DECIMAL(10,2)) AS metric_value, 'INFO' AS severity FROM m
  UNION ALL SELECT k, 'error_rate_pct', n > 0 AND err_c > 500, CAST(err_c / 100 AS DECIMAL(10,2)), 'HIGH' FROM m
  UNION ALL SELECT k, 'avg_execution_time_sec', n > 0 AND avg_m > 1000, CAST(((avg_m + 5) // 10) / 100 AS DECIMAL(10,2)), 'HIGH' FROM m
  UNION ALL SELECT k, 'sla_breach_rate_pct', n > 0 AND sla_c > 1000, CAST(sla_c / 100 AS DECIMAL(10,2)), 'MEDIUM' FROM m
), fired AS (
  SELECT * FROM f WHERE fires
), runs AS (
  -- consecutive firing steps of one metric share k - row_number; an alert at step k
  -- suppresses step k + 1 only, so every other step of a run emits
  SELECT *, k - row_number() OVER (PARTITION BY metric_name ORDER BY k) AS island FROM fired
), pos AS (
  SELECT *, k - min(k) OVER (PARTITION BY metric_name, island) AS run_pos FROM runs
)
SELECT TIMESTAMP '2025-08-01 00:10:00' + k * INTERVAL 10 MINUTE AS alert_time, metric_name, metric_value, severity
FROM pos
WHERE run_pos % 2 = 0
ORDER BY alert_time, metric_name
