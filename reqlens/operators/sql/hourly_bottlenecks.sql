WITH s AS (
  SELECT CAST(hour("timestamp") AS INTEGER) AS hour_of_day, count(*)::HUGEINT AS n,
         sum(execution_time)::HUGEINT AS ms,
         sum(CASE WHEN status = 500 THEN 1 ELSE 0 END)::HUGEINT AS err
  FROM system_logs GROUP BY 1
)
SELECT hour_of_day, CAST(n AS BIGINT) AS total_requests,
       CAST((2 * ms + n) // (2 * n) AS DOUBLE) / 1000 AS avg_execution_time_sec,
       CAST((2 * 10000 * err + n) // (2 * n) AS DOUBLE) / 100 AS error_rate_pct,
       CASE WHEN n >= 1000 AND ms >= 500 * n THEN 'Peak-hour overload'
            WHEN 100 * err >= 8 * n THEN 'Error spike hour'
            ELSE 'Normal hour' END AS problem_statement,
       CASE WHEN n >= 1000 AND ms >= 500 * n THEN 'HIGH'
            WHEN 100 * err >= 8 * n THEN 'MEDIUM'
            ELSE 'LOW' END AS impact_level,
       CASE WHEN n >= 1000 AND ms >= 500 * n THEN 'Scale resources in this hour window; pre-warm cache and optimize heavy queries'
            WHEN 100 * err >= 8 * n THEN 'Inspect deployment/incident logs for this hour and stabilize failing dependencies'
            ELSE 'No special hour-level action required' END AS recommended_solution
FROM s
ORDER BY impact_level DESC, total_requests DESC, hour_of_day
