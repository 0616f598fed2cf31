SELECT id, endpoint, status, "timestamp", execution_time / 1000 AS execution_time_sec,
       rows_scanned, joins_count,
       'Complex query' AS problem, 'joins_count > 2' AS cause,
       'Reduce joins and pre-aggregate intermediate data' AS recommended_solution
FROM system_logs
WHERE joins_count > 2
ORDER BY joins_count DESC, execution_time DESC, id
LIMIT 200
