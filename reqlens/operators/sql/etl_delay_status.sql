WITH s AS (
  SELECT max(load_time) AS last_etl_run_time FROM etl_metrics
), d AS (
  SELECT last_etl_run_time,
         CAST(date_sub('minute', last_etl_run_time, TIMESTAMP '2026-01-01 00:00:00') AS BIGINT) AS etl_delay_minutes
  FROM s
)
SELECT last_etl_run_time, etl_delay_minutes,
       CASE WHEN last_etl_run_time IS NULL THEN 'NO_RUN_HISTORY'
            WHEN etl_delay_minutes <= 15 THEN 'HEALTHY'
            WHEN etl_delay_minutes <= 60 THEN 'DELAYED'
            ELSE 'CRITICAL_DELAY' END AS pipeline_status,
       CASE WHEN last_etl_run_time IS NULL THEN 'Run simulator/ETL to generate fresh data'
            WHEN etl_delay_minutes <= 15 THEN 'No action needed'
            WHEN etl_delay_minutes <= 60 THEN 'Check ingestion scheduler and DB write backlog'
            ELSE 'Escalate incident, restart ingestion job, and validate source availability' END AS recommended_fix
FROM d
