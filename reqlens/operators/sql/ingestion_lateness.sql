WITH r AS (
  SELECT etl_run_id, "timestamp", ingested_at,
         epoch_us(ingested_at) - epoch_us("timestamp") AS lag_us
  FROM system_logs
), s AS (
  SELECT etl_run_id AS run_id, count(*)::HUGEINT AS n,
         -- whole seconds, truncated toward zero
         sum(CASE WHEN sign(lag_us) * (abs(lag_us) // 1000000) > 24 * 3600 THEN 1 ELSE 0 END)::HUGEINT AS late,
         sum(CASE WHEN "timestamp" > ingested_at THEN 1 ELSE 0 END)::HUGEINT AS future,
         max(sign(lag_us) * (abs(lag_us) // 1000000))::HUGEINT AS max_lag_s,
         min(ingested_at) AS first_ingested_at
  FROM r GROUP BY etl_run_id
)
SELECT run_id, CAST(n AS BIGINT) AS total_rows, CAST(late AS BIGINT) AS late_rows, CAST(future AS BIGINT) AS future_rows,
       CAST((2 * 10000 * late + n) // (2 * n) AS DOUBLE) / 100 AS late_pct,
       CAST((2 * 10000 * future + n) // (2 * n) AS DOUBLE) / 100 AS future_pct,
       CAST(sign(max_lag_s) * ((2 * 100 * abs(max_lag_s) + 3600) // 7200) AS DOUBLE) / 100 AS max_lag_hours,
       first_ingested_at
FROM s
ORDER BY first_ingested_at, run_id NULLS FIRST
