WITH s AS (
  SELECT endpoint, count(*)::HUGEINT AS n, sum(execution_time)::HUGEINT AS ms,
         sum(coalesce(rows_scanned, 0))::HUGEINT AS rows_sum,
         sum(coalesce(joins_count, 0))::HUGEINT AS joins_sum
  FROM system_logs GROUP BY endpoint
  HAVING count(*) >= 10
)
SELECT endpoint, CAST(n AS BIGINT) AS sampled_requests,
       CAST((2 * ms + n) // (2 * n) AS DOUBLE) / 1000 AS avg_execution_time_sec,
       CAST((2 * 100 * rows_sum + n) // (2 * n) AS DOUBLE) / 100 AS avg_rows_scanned,
       CAST((2 * 100 * joins_sum + n) // (2 * n) AS DOUBLE) / 100 AS avg_joins_count,
       CASE WHEN rows_sum >= 5000 * n THEN 'High table scan pressure'
            WHEN joins_sum >= 5 * n THEN 'Join-heavy query pattern'
            ELSE 'Query complexity acceptable' END AS problem_statement,
       CASE WHEN rows_sum >= 5000 * n OR joins_sum >= 5 * n THEN 'HIGH'
            WHEN rows_sum >= 2000 * n OR joins_sum >= 3 * n THEN 'MEDIUM'
            ELSE 'LOW' END AS impact_level,
       CASE WHEN rows_sum >= 5000 * n THEN 'Add selective indexes, avoid SELECT *, and tighten WHERE filters'
            WHEN joins_sum >= 5 * n THEN 'Reduce joins, denormalize hot paths, or pre-aggregate intermediate results'
            ELSE 'No complexity action needed now' END AS recommended_solution
FROM s
ORDER BY impact_level DESC, avg_rows_scanned DESC, avg_joins_count DESC, endpoint
