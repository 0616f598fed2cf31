WITH s AS (
  SELECT endpoint, count(*)::HUGEINT AS n, sum(execution_time)::HUGEINT AS ms,
         sum(CASE WHEN status = 500 THEN 1 ELSE 0 END)::HUGEINT AS err
  FROM system_logs GROUP BY endpoint
), r AS (
  SELECT endpoint, CAST(n AS BIGINT) AS total_requests,
         CAST((2 * 10000 * err + n) // (2 * n) AS DOUBLE) / 100 AS error_rate_pct,
         CAST((2 * ms + n) // (2 * n) AS DOUBLE) / 1000 AS avg_execution_time_sec,
         CASE WHEN 100 * err >= 10 * n THEN 'Error handling issue'
              WHEN ms >= 600 * n THEN 'Latency + reliability issue'
              ELSE 'Stable error profile' END AS root_cause,
         CASE WHEN 100 * err >= 10 * n THEN 'Inspect app logs, retries, and upstream dependency failures'
              WHEN ms >= 600 * n THEN 'Optimize endpoint queries and add timeout-safe fallback'
              ELSE 'No urgent fix needed' END AS recommended_fix
  FROM s
  WHERE n >= 10 AND (100 * err >= 5 * n OR ms >= 600 * n)
)
SELECT * FROM r
ORDER BY error_rate_pct DESC, avg_execution_time_sec DESC, endpoint
LIMIT 20
