WITH r AS (
  SELECT execution_time AS v,
         row_number() OVER (ORDER BY execution_time) AS rn,
         count(*) OVER () AS n
  FROM system_logs
), t AS (SELECT count(*) AS n FROM system_logs)
SELECT CAST(t.n AS BIGINT) AS total_requests,
       CAST((SELECT v FROM r WHERE rn = (50 * r.n + 99) // 100 LIMIT 1) AS INTEGER) AS p50_ms,
       CAST((SELECT v FROM r WHERE rn = (95 * r.n + 99) // 100 LIMIT 1) AS INTEGER) AS p95_ms,
       CAST((SELECT v FROM r WHERE rn = (99 * r.n + 99) // 100 LIMIT 1) AS INTEGER) AS p99_ms
FROM t
