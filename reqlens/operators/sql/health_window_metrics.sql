WITH s AS (
  SELECT count(*)::HUGEINT AS n, sum(execution_time)::HUGEINT AS ms,
         sum(CASE WHEN status = 500 THEN 1 ELSE 0 END)::HUGEINT AS err,
         sum(CASE WHEN execution_time > 500 THEN 1 ELSE 0 END)::HUGEINT AS sla
  FROM system_logs
  WHERE "timestamp" >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 60 MINUTE
)
SELECT CAST(n AS BIGINT) AS total_requests,
       coalesce(CAST((2 * 10000 * err + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 100, 0) AS error_rate_pct,
       coalesce(CAST((2 * ms + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 1000, 0) AS avg_execution_time_sec,
       coalesce(CAST((2 * 10000 * sla + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 100, 0) AS sla_breach_rate_pct
FROM s
