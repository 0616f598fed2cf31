WITH s AS (
  SELECT CASE WHEN execution_time > 5000 THEN 'HIGH'
              WHEN execution_time >= 3000 THEN 'MEDIUM'
              ELSE 'NORMAL' END AS alert_severity,
         count(*)::HUGEINT AS n, sum(execution_time)::HUGEINT AS ms, max(execution_time) AS max_ms
  FROM system_logs GROUP BY 1
)
SELECT alert_severity, CAST(n AS BIGINT) AS request_count,
       CAST((2 * ms + n) // (2 * n) AS DOUBLE) / 1000 AS avg_execution_time_sec,
       CAST(max_ms AS DOUBLE) / 1000 AS max_execution_time_sec
FROM s
ORDER BY request_count DESC, alert_severity
