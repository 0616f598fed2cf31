WITH s AS (
  SELECT endpoint, count(*)::HUGEINT AS n, sum(execution_time)::HUGEINT AS ms,
         sum(CASE WHEN status = 500 THEN 1 ELSE 0 END)::HUGEINT AS err,
         sum(CASE WHEN execution_time > 500 THEN 1 ELSE 0 END)::HUGEINT AS sla
  FROM system_logs GROUP BY endpoint
), r AS (
  SELECT endpoint, n, ms, err, sla,
         -- risk over the common denominator 100·n
         5000 * err + 3500 * sla + least(3 * ms, 3000 * n) AS risk_num
  FROM s
)
SELECT endpoint, CAST(n AS BIGINT) AS total_requests,
       CAST((2 * ms + n) // (2 * n) AS DOUBLE) / 1000 AS avg_execution_time_sec,
       CAST((2 * 10000 * err + n) // (2 * n) AS DOUBLE) / 100 AS error_rate_pct,
       CAST((2 * 10000 * sla + n) // (2 * n) AS DOUBLE) / 100 AS sla_breach_rate_pct,
       CAST((2 * 100 * risk_num + 100 * n) // (2 * 100 * n) AS DOUBLE) / 100 AS endpoint_risk_score
FROM r
ORDER BY endpoint_risk_score DESC, total_requests DESC, endpoint
