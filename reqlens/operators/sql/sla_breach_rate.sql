WITH s AS (
  SELECT count(*)::HUGEINT AS n,
         sum(CASE WHEN execution_time > 500 THEN 1 ELSE 0 END)::HUGEINT AS sla
  FROM system_logs
)
SELECT CAST((2 * 10000 * sla + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 100 AS sla_breach_rate_pct FROM s
