WITH requests AS (
  SELECT DISTINCT ON (id)
         array_to_string([CASE WHEN regexp_full_match(part, '[0-9]+') THEN '{id}' ELSE part END
                          FOR part IN string_split(split_part(endpoint, '?', 1), '/')], '/') AS route,
         "timestamp" >= TIMESTAMP '2025-12-25 00:00:00' AS recent,
         status = 500 AS error, execution_time > 500 AS breach
  FROM system_logs
  WHERE "timestamp" >= TIMESTAMP '2025-11-27 00:00:00' AND "timestamp" < TIMESTAMP '2026-01-01 00:00:00'
), shares AS (
  SELECT route,
         count(*) FILTER (NOT recent) AS m, count(*) FILTER (recent) AS n,
         count(*) FILTER (NOT recent AND error) / m AS be, count(*) FILTER (recent AND error) / n AS re,
         count(*) FILTER (NOT recent AND breach) / m AS bb, count(*) FILTER (recent AND breach) / n AS rb,
         100 * count(*) FILTER (NOT recent AND error) / m AS be_pct, 100 * count(*) FILTER (recent AND error) / n AS re_pct,
         100 * count(*) FILTER (NOT recent AND breach) / m AS bb_pct, 100 * count(*) FILTER (recent AND breach) / n AS rb_pct,
         count(*) FILTER (error) / count(*) AS pe, count(*) FILTER (breach) / count(*) AS pb
  FROM requests GROUP BY route HAVING m >= 10 AND n >= 10
), scores AS (
  SELECT *,
         CASE WHEN pe IN (0, 1) THEN 0 ELSE (re - be) / sqrt(pe * (1 - pe) * (1 / n + 1 / m)) END AS ze,
         CASE WHEN pb IN (0, 1) THEN 0 ELSE (rb - bb) / sqrt(pb * (1 - pb) * (1 / n + 1 / m)) END AS zb
  FROM shares
)
SELECT route, m AS baseline_requests, n AS recent_requests,
       be_pct AS baseline_error_rate_pct, re_pct AS recent_error_rate_pct, ze AS error_z,
       bb_pct AS baseline_sla_breach_rate_pct, rb_pct AS recent_sla_breach_rate_pct, zb AS sla_breach_z,
       ze > 3 OR zb > 3 AS regressed
FROM scores
