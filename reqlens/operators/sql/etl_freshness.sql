WITH s AS (
  SELECT CAST(trunc((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(max(load_time))) / 1000000) AS HUGEINT) AS secs
  FROM etl_metrics
)
SELECT CAST(sign(secs) * ((2 * 100 * abs(secs) + 60) // 120) AS DOUBLE) / 100 AS minutes_since_last_load
FROM s
