WITH rows AS (
  SELECT etl_run_id,
         concat_ws(chr(31), ip, endpoint, CAST(status AS VARCHAR), strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f'),
                   CAST(execution_time AS VARCHAR), coalesce(CAST(rows_scanned AS VARCHAR), 'null'),
                   coalesce(CAST(joins_count AS VARCHAR), 'null')) AS row_text
  FROM system_logs
  WHERE etl_run_id IS NOT NULL
), runs AS (
  -- the run's rows as one sorted text: equal texts are equal multisets
  SELECT etl_run_id, count(*) AS row_count, string_agg(row_text, chr(30) ORDER BY row_text) AS content
  FROM rows GROUP BY etl_run_id
), g AS (
  SELECT etl_run_id, row_count,
         min(etl_run_id) OVER (PARTITION BY row_count, content) AS duplicate_of,
         count(*) OVER (PARTITION BY row_count, content) AS runs_in_group
  FROM runs
)
SELECT etl_run_id AS run_id, duplicate_of, CAST(row_count AS BIGINT) AS row_count,
       CAST(runs_in_group AS BIGINT) AS runs_in_group
FROM g
WHERE runs_in_group > 1
ORDER BY duplicate_of, run_id
