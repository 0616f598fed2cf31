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
       CAST((2 * 10000 * sla + n) // (2 * n) AS DOUBLE) / 100 AS sla_breach_rate_pct,
       CASE WHEN 100 * err >= 8 * n THEN 'High error endpoint'
            WHEN 100 * sla >= 35 * n THEN 'High SLA breach endpoint'
            WHEN ms >= 600 * n THEN 'Slow endpoint'
            ELSE 'Endpoint stable' END AS problem_statement,
       CASE WHEN 100 * err >= 8 * n OR 100 * sla >= 35 * n THEN 'HIGH'
            WHEN ms >= 450 * n THEN 'MEDIUM'
            ELSE 'LOW' END AS impact_level,
       CASE WHEN 100 * err >= 8 * n THEN 'Check app logs and retries; review error-prone code paths'
            WHEN 100 * sla >= 35 * n THEN 'Add index on endpoint/time filters; reduce expensive joins and scans'
            WHEN ms >= 600 * n THEN 'Optimize SQL and API logic; add caching for hot endpoint'
            ELSE 'No immediate action needed' END AS recommended_solution
FROM s
ORDER BY impact_level DESC, avg_execution_time_sec DESC, total_requests DESC, endpoint
