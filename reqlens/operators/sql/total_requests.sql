SELECT CAST(count(*) AS BIGINT) AS total_requests
FROM system_logs
