WITH s AS (
  SELECT CAST(hour("timestamp") AS INTEGER) AS hour_of_day, count(*)::HUGEINT AS n,
         sum(execution_time)::HUGEINT AS ms,
         sum(coalesce(rows_scanned, 0))::HUGEINT AS rows_sum,
         sum(coalesce(joins_count, 0))::HUGEINT AS joins_sum
  FROM system_logs GROUP BY 1
)
SELECT hour_of_day, CAST(n AS BIGINT) AS total_requests,
       CAST((2 * ms + n) // (2 * n) AS DOUBLE) / 1000 AS avg_execution_time_sec,
       CAST((2 * 100 * rows_sum + n) // (2 * n) AS DOUBLE) / 100 AS avg_rows_scanned,
       CAST((2 * 100 * joins_sum + n) // (2 * n) AS DOUBLE) / 100 AS avg_joins_count
FROM s
ORDER BY hour_of_day
