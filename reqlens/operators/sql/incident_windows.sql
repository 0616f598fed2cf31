WITH m AS (
  SELECT strftime("timestamp", '%Y-%m-%d %H:') || lpad(CAST((minute("timestamp") // 10) * 10 AS VARCHAR), 2, '0') || ':00'
           AS bucket,
         count(*)::HUGEINT AS n,
         sum(CASE WHEN status = 500 THEN 1 ELSE 0 END)::HUGEINT AS err,
         sum(CASE WHEN execution_time > 500 THEN 1 ELSE 0 END)::HUGEINT AS sla
  FROM system_logs GROUP BY 1
), d AS (
  SELECT *, CAST(bucket AS TIMESTAMP) AS t FROM m
  WHERE n >= 20 AND (100 * err >= 10 * n OR 100 * sla >= 50 * n)
), s AS (
  SELECT *, CASE WHEN lag(t) OVER (ORDER BY t) IS NULL
                   OR date_diff('minute', lag(t) OVER (ORDER BY t), t) > 20 THEN 1 ELSE 0 END AS new
  FROM d
), i AS (
  SELECT *, sum(new) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS incident,
         CAST(err AS DOUBLE) / CAST(n AS DOUBLE) AS r
  FROM s
), p AS (
  SELECT incident, bucket AS peak_error_bucket,
         row_number() OVER (PARTITION BY incident ORDER BY r DESC, bucket DESC) AS k
  FROM i
), g AS (
  SELECT incident, min(t) AS first_t, max(t) AS last_t, count(*) AS degraded_buckets,
         sum(n) AS n, sum(err) AS err, sum(sla) AS sla
  FROM i GROUP BY incident
)
SELECT strftime(first_t, '%Y-%m-%d %H:%M:00') AS window_start,
       strftime(last_t + INTERVAL 10 MINUTE, '%Y-%m-%d %H:%M:00') AS window_end,
       CAST(degraded_buckets AS BIGINT) AS degraded_buckets, CAST(n AS BIGINT) AS total_requests,
       CAST(err AS BIGINT) AS error_requests,
       CAST((2 * 10000 * err + n) // (2 * n) AS DOUBLE) / 100 AS error_rate_pct,
       CAST((2 * 10000 * sla + n) // (2 * n) AS DOUBLE) / 100 AS sla_breach_rate_pct,
       p.peak_error_bucket
FROM g JOIN p ON p.incident = g.incident AND p.k = 1
ORDER BY window_start
