WITH s AS (
  SELECT strftime("timestamp", '%Y-%m-%d %H:%M:00') AS minute_bucket, count(*)::HUGEINT AS n,
         sum(execution_time)::HUGEINT AS ms,
         sum(CASE WHEN status = 500 THEN 1 ELSE 0 END)::HUGEINT AS err
  FROM system_logs GROUP BY 1
  HAVING count(*) >= 20
)
SELECT minute_bucket, CAST(n AS BIGINT) AS requests_per_minute,
       CAST((2 * ms + n) // (2 * n) AS DOUBLE) / 1000 AS avg_execution_time_sec,
       CAST((2 * 10000 * err + n) // (2 * n) AS DOUBLE) / 100 AS error_rate_pct,
       CASE WHEN n >= 50 AND ms >= 600 * n THEN 'Traffic burst causing latency'
            WHEN 100 * err >= 8 * n THEN 'Error spike in minute bucket'
            ELSE 'Normal minute bucket' END AS root_cause,
       CASE WHEN n >= 50 AND ms >= 600 * n THEN 'Scale resources and cache hot endpoints for this time window'
            WHEN 100 * err >= 8 * n THEN 'Investigate deployment logs and dependency health for this period'
            ELSE 'No immediate fix needed' END AS recommended_fix
FROM s
ORDER BY minute_bucket DESC
LIMIT 120
