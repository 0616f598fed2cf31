WITH s AS (
  SELECT CAST("timestamp" AS DATE) AS request_date, count(*)::HUGEINT AS n,
         sum(execution_time)::HUGEINT AS ms,
         sum(CASE WHEN status >= 400 THEN 1 ELSE 0 END)::HUGEINT AS bad,
         sum(CASE WHEN execution_time > 500 THEN 1 ELSE 0 END)::HUGEINT AS sla
  FROM system_logs
  WHERE "timestamp" >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY
  GROUP BY 1
)
SELECT request_date, CAST(n AS BIGINT) AS total_requests,
       CAST((2 * ms + n) // (2 * n) AS DOUBLE) / 1000 AS avg_execution_time_sec,
       CAST((2 * 10000 * bad + n) // (2 * n) AS DOUBLE) / 100 AS error_rate_pct,
       CAST((2 * 10000 * sla + n) // (2 * n) AS DOUBLE) / 100 AS sla_breach_rate_pct
FROM s
ORDER BY request_date
