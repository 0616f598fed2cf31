WITH s AS (
  SELECT count(*)::HUGEINT AS n, sum(execution_time)::HUGEINT AS ms
  FROM system_logs
)
SELECT CAST((2 * ms + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 1000 AS avg_execution_time_sec FROM s
