WITH s AS (
  SELECT endpoint, count(*)::HUGEINT AS n, sum(execution_time)::HUGEINT AS ms, max(execution_time) AS max_ms
  FROM system_logs GROUP BY endpoint
  HAVING count(*) >= 10
), r AS (
  SELECT endpoint, CAST(n AS BIGINT) AS total_requests,
         CAST((2 * ms + n) // (2 * n) AS DOUBLE) / 1000 AS avg_execution_time_sec,
         CAST(max_ms AS DOUBLE) / 1000 AS max_execution_time_sec
  FROM s
)
SELECT * FROM r
ORDER BY avg_execution_time_sec DESC, total_requests DESC, endpoint
LIMIT 10
