WITH s AS (
  SELECT status, count(*)::HUGEINT AS n FROM system_logs GROUP BY status
), t AS (SELECT sum(n) AS total FROM s)
SELECT CAST(status AS SMALLINT) AS status, CAST(n AS BIGINT) AS total_requests,
       CAST((2 * 10000 * n + total) // (2 * total) AS DOUBLE) / 100 AS request_share_pct
FROM s, t
ORDER BY total_requests DESC, status
