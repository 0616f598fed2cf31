SELECT CAST(count(*) AS BIGINT) AS error_requests
FROM system_logs
WHERE status = 500
