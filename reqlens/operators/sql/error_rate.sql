WITH s AS (
  SELECT count(*)::HUGEINT AS n,
         sum(CASE WHEN status = 500 THEN 1 ELSE 0 END)::HUGEINT AS err
  FROM system_logs
)
SELECT CAST((2 * 10000 * err + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 100 AS error_rate_pct FROM s
