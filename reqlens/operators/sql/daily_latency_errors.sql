WITH s AS (
  SELECT CAST("timestamp" AS DATE) AS request_date, count(*)::HUGEINT AS n,
         sum(execution_time)::HUGEINT AS ms,
         sum(CASE WHEN status = 500 THEN 1 ELSE 0 END)::HUGEINT AS err
  FROM system_logs GROUP BY 1
)
SELECT request_date, CAST(n AS BIGINT) AS total_requests,
       CAST((2 * ms + n) // (2 * n) AS DOUBLE) / 1000 AS avg_execution_time_sec,
       CAST((2 * 10000 * err + n) // (2 * n) AS DOUBLE) / 100 AS error_rate_pct
FROM s
ORDER BY request_date
