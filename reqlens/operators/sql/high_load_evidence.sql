SELECT id, endpoint, status, "timestamp", execution_time / 1000 AS execution_time_sec,
       rows_scanned, joins_count,
       'High load query' AS problem, 'rows_scanned high' AS cause,
       'Add index and tighten WHERE filters' AS recommended_solution
FROM system_logs
WHERE rows_scanned >= 5000
ORDER BY rows_scanned DESC, execution_time DESC, id
LIMIT 200
