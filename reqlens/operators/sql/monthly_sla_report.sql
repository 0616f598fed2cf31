WITH stored AS (
  SELECT 0 AS archived, id, "timestamp" AS t, endpoint, status, execution_time FROM system_logs
  UNION ALL
  SELECT 1, id, "timestamp", endpoint, status, execution_time FROM system_logs_archive
), requests AS (
  SELECT DISTINCT ON (id)
         CAST(date_trunc('month', t) AS DATE) AS month,
         array_to_string([CASE WHEN regexp_full_match(part, '[0-9]+') THEN '{id}' ELSE part END
                          FOR part IN string_split(split_part(endpoint, '?', 1), '/')], '/') AS route,
         status, execution_time
  FROM stored ORDER BY id, archived
), scoped AS (
  SELECT month, route, status, execution_time FROM requests
  UNION ALL
  SELECT month, NULL, status, execution_time FROM requests
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month, route ORDER BY execution_time) AS rn,
         count(*) OVER (PARTITION BY month, route) AS n
  FROM scoped
)
SELECT month, route, count(*) AS total_requests,
       ((20000 * count(*) FILTER (status = 200) + count(*)) // (2 * count(*))) / 100 AS success_rate_pct,
       ((20000 * count(*) FILTER (execution_time <= 500) + count(*)) // (2 * count(*))) / 100 AS sla_compliance_pct,
       CAST(max(execution_time) FILTER (rn = (95 * n + 99) // 100) AS INTEGER) AS p95_ms,
       CAST(max(execution_time) FILTER (rn = (99 * n + 99) // 100) AS INTEGER) AS p99_ms
FROM ranked
GROUP BY month, route
