WITH s AS (
  SELECT count(*)::HUGEINT AS n,
         sum(CASE WHEN status = 200 THEN 1 ELSE 0 END)::HUGEINT AS ok
  FROM system_logs
)
SELECT CAST((2 * 10000 * ok + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 100 AS success_rate_pct FROM s
