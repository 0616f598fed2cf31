WITH s AS (
  SELECT count(*)::HUGEINT AS n,
         sum(execution_time)::HUGEINT AS ms,
         sum(CASE WHEN status = 200 THEN 1 ELSE 0 END)::HUGEINT AS ok,
         sum(CASE WHEN status = 500 THEN 1 ELSE 0 END)::HUGEINT AS err,
         sum(CASE WHEN status = 404 THEN 1 ELSE 0 END)::HUGEINT AS nf,
         sum(CASE WHEN execution_time > 500 THEN 1 ELSE 0 END)::HUGEINT AS sla
  FROM system_logs
)
SELECT CAST(n AS BIGINT) AS total_requests,
       CAST((2 * ms + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 1000 AS avg_execution_time_sec,
       CAST(err AS BIGINT) AS error_count,
       CAST((2 * 10000 * ok + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 100 AS success_rate_pct,
       CAST((2 * 10000 * err + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 100 AS error_rate_pct,
       CAST((2 * 10000 * nf + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 100 AS not_found_rate_pct,
       CAST((2 * 10000 * sla + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 100 AS sla_breach_rate_pct,
       CAST((2 * 100 * (50 * ok + 30 * (n - err) + 20 * (n - sla)) + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 100
         AS health_score_pct
FROM s
