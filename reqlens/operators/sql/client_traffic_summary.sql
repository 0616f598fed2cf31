WITH s AS (
  SELECT ip, count(*)::HUGEINT AS n, sum(execution_time)::HUGEINT AS ms,
         sum(CASE WHEN status = 500 THEN 1 ELSE 0 END)::HUGEINT AS err,
         count(DISTINCT endpoint) AS distinct_endpoints,
         min("timestamp") AS first_seen, max("timestamp") AS last_seen
  FROM system_logs GROUP BY ip
), t AS (SELECT sum(n) AS total FROM s)
SELECT ip, CAST(n AS BIGINT) AS total_requests,
       CAST((2 * 10000 * n + total) // (2 * total) AS DOUBLE) / 100 AS request_share_pct,
       CAST((2 * 10000 * err + n) // (2 * n) AS DOUBLE) / 100 AS error_rate_pct,
       CAST((2 * ms + n) // (2 * n) AS DOUBLE) / 1000 AS avg_execution_time_sec,
       CAST(distinct_endpoints AS BIGINT) AS distinct_endpoints, first_seen, last_seen
FROM s, t
ORDER BY total_requests DESC, ip
