WITH s AS (
  SELECT count(*)::HUGEINT AS n, sum(execution_time)::HUGEINT AS ms,
         sum(CASE WHEN status = 500 THEN 1 ELSE 0 END)::HUGEINT AS err,
         sum(CASE WHEN execution_time > 500 THEN 1 ELSE 0 END)::HUGEINT AS sla
  FROM system_logs
)
SELECT 'system_overview' AS scope,
       CASE WHEN 100 * sla >= 40 * n THEN 'High SLA breach rate'
            WHEN 100 * sla >= 20 * n THEN 'Moderate SLA breach rate'
            ELSE 'SLA mostly stable' END AS problem_statement,
       CASE WHEN 100 * sla >= 40 * n THEN 'HIGH'
            WHEN 100 * sla >= 20 * n THEN 'MEDIUM'
            ELSE 'LOW' END AS impact_level,
       CASE WHEN 100 * sla >= 40 * n THEN 'Add index on heavy filters, reduce join complexity, tune slow endpoints first'
            WHEN 100 * sla >= 20 * n THEN 'Review top slow endpoints, optimize query plans, add targeted caching'
            ELSE 'Continue monitoring and keep current tuning baseline' END AS recommended_solution,
       CAST((2 * ms + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 1000 AS avg_execution_time_sec,
       CAST((2 * 10000 * err + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 100 AS error_rate_pct,
       CAST((2 * 10000 * sla + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 100 AS sla_breach_rate_pct
FROM s
