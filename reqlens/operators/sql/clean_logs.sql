SELECT id, endpoint, status, "timestamp",
       CAST("timestamp" AS DATE) AS request_date,
       strftime("timestamp", '%Y-%m-%d %H:%M:00') AS minute_bucket,
       CAST(execution_time / 1000 AS DECIMAL(14,3)) AS exec_sec,
       rows_scanned, joins_count,
       CASE WHEN status = 200 THEN 1 ELSE 0 END AS is_success,
       CASE WHEN status = 500 THEN 1 ELSE 0 END AS is_error,
       CASE WHEN status = 404 THEN 1 ELSE 0 END AS is_not_found,
       CASE WHEN execution_time > 500 THEN 1 ELSE 0 END AS is_sla_breach
FROM system_logs
