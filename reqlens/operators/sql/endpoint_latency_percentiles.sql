WITH r AS (
  SELECT endpoint, execution_time AS v,
         row_number() OVER (PARTITION BY endpoint ORDER BY execution_time) AS rn,
         count(*) OVER (PARTITION BY endpoint) AS n
  FROM system_logs
)
SELECT endpoint, CAST(max(n) AS BIGINT) AS total_requests,
       CAST(max(CASE WHEN rn = (50 * n + 99) // 100 THEN v END) AS INTEGER) AS p50_ms,
       CAST(max(CASE WHEN rn = (95 * n + 99) // 100 THEN v END) AS INTEGER) AS p95_ms,
       CAST(max(CASE WHEN rn = (99 * n + 99) // 100 THEN v END) AS INTEGER) AS p99_ms
FROM r
GROUP BY endpoint
ORDER BY endpoint
