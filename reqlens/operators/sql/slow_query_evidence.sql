SELECT id, endpoint, status, "timestamp", execution_time / 1000 AS execution_time_sec,
       rows_scanned, joins_count,
       'Slow query' AS problem, 'High execution time' AS cause,
       'Rewrite query, optimize endpoint logic, and add caching' AS recommended_solution
FROM system_logs
WHERE execution_time > 5000
ORDER BY execution_time DESC, id
LIMIT 200
