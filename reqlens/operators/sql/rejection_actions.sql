WITH s AS (
  SELECT reason, count(*)::HUGEINT AS n FROM rejected_logs GROUP BY reason
), t AS (SELECT sum(n) AS total FROM s)
SELECT reason, CAST(n AS BIGINT) AS rejected_count,
       CAST((2 * 10000 * n + total) // (2 * total) AS DOUBLE) / 100 AS rejected_share_pct,
       CASE WHEN 100 * n >= 30 * total THEN 'HIGH'
            WHEN 100 * n >= 15 * total THEN 'MEDIUM'
            ELSE 'LOW' END AS impact_level,
       CASE WHEN lower(reason) LIKE '%status%' THEN 'Fix status mapping and add strict API contract validation'
            WHEN lower(reason) LIKE '%execution%' THEN 'Clamp invalid latency values and validate execution_time at source'
            WHEN lower(reason) LIKE '%endpoint%' THEN 'Validate endpoint format and block blanks before insert'
            ELSE 'Review rejection sample payloads and add source-side validation rules' END AS recommended_solution
FROM s, t
ORDER BY rejected_count DESC, reason
