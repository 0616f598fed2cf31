WITH s AS (
  SELECT CAST(hour("timestamp") AS INTEGER) AS hour_of_day, count(*)::HUGEINT AS n,
         sum(execution_time)::HUGEINT AS ms,
         sum(CASE WHEN status = 500 THEN 1 ELSE 0 END)::HUGEINT AS err
  FROM system_logs GROUP BY 1
)
SELECT hour_of_day, CAST(n AS BIGINT) AS total_requests,
       CAST((2 * 10000 * err + n) // (2 * n) AS DOUBLE) / 100 AS error_rate_pct,
       CAST((2 * ms + n) // (2 * n) AS DOUBLE) / 1000 AS avg_execution_time_sec
FROM s
ORDER BY hour_of_day
