SELECT CASE WHEN execution_time <= 100 THEN 'Excellent'
            WHEN execution_time <= 300 THEN 'Good'
            WHEN execution_time <= 700 THEN 'Moderate'
            ELSE 'Slow' END AS latency_bucket,
       CAST(count(*) AS BIGINT) AS request_count
FROM system_logs
GROUP BY 1
ORDER BY request_count DESC, latency_bucket
