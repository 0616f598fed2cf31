WITH s AS (
  SELECT endpoint, count(*)::HUGEINT AS n, sum(execution_time)::HUGEINT AS ms,
         sum(coalesce(rows_scanned, 0))::HUGEINT AS rows_sum,
         sum(coalesce(joins_count, 0))::HUGEINT AS joins_sum
  FROM system_logs GROUP BY endpoint
  HAVING count(*) >= 10
)
SELECT endpoint, CAST(n AS BIGINT) AS total_requests,
       CAST((2 * ms + n) // (2 * n) AS DOUBLE) / 1000 AS avg_execution_time_sec,
       CAST((2 * 100 * rows_sum + n) // (2 * n) AS DOUBLE) / 100 AS avg_rows_scanned,
       CAST((2 * 100 * joins_sum + n) // (2 * n) AS DOUBLE) / 100 AS avg_joins_count,
       CASE WHEN ms > 5000 * n THEN 'Slow query'
            WHEN rows_sum >= 5000 * n THEN 'High load'
            WHEN joins_sum > 2 * n THEN 'Complex query'
            ELSE 'No critical issue' END AS problem,
       CASE WHEN ms > 5000 * n THEN 'High execution time'
            WHEN rows_sum >= 5000 * n THEN 'rows_scanned high'
            WHEN joins_sum > 2 * n THEN 'joins_count > 2'
            ELSE 'Stable behavior' END AS cause,
       CASE WHEN rows_sum >= 5000 * n THEN 'Create selective indexes on endpoint/timestamp/status filters'
            WHEN joins_sum > 2 * n THEN 'Simplify join path and pre-aggregate heavy transformations'
            WHEN ms > 5000 * n THEN 'Refactor expensive SQL and optimize endpoint logic'
            ELSE 'Continue monitoring baseline behavior' END AS recommended_solution
FROM s
WHERE ms > 3000 * n OR rows_sum >= 2000 * n OR joins_sum > 2 * n
ORDER BY avg_execution_time_sec DESC, avg_rows_scanned DESC, avg_joins_count DESC, endpoint
