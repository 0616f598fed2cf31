WITH s AS (
  SELECT count(*)::HUGEINT AS n,
         sum(CASE WHEN status = 404 THEN 1 ELSE 0 END)::HUGEINT AS nf
  FROM system_logs
)
SELECT CAST((2 * 10000 * nf + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 100 AS not_found_rate_pct FROM s
