WITH s AS (
  SELECT endpoint, count(*)::HUGEINT AS n, sum(execution_time)::HUGEINT AS ms, max(execution_time) AS max_ms,
         sum(CASE WHEN status = 500 THEN 1 ELSE 0 END)::HUGEINT AS err,
         sum(CASE WHEN execution_time > 500 THEN 1 ELSE 0 END)::HUGEINT AS sla
  FROM system_logs GROUP BY endpoint
  HAVING count(*) >= 10
)
SELECT endpoint, CAST(n AS BIGINT) AS total_requests,
       CAST((2 * ms + n) // (2 * n) AS DOUBLE) / 1000 AS avg_execution_time_sec,
       CAST(max_ms AS DOUBLE) / 1000 AS max_execution_time_sec,
       CAST((2 * 10000 * err + n) // (2 * n) AS DOUBLE) / 100 AS error_rate_pct,
       CAST((2 * 10000 * sla + n) // (2 * n) AS DOUBLE) / 100 AS sla_breach_rate_pct
FROM s
ORDER BY total_requests DESC, avg_execution_time_sec DESC, endpoint
