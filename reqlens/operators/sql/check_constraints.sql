WITH
sl AS (
  UNPIVOT (
    SELECT count_if(id IS NULL) AS not_null_id, count_if(ip IS NULL) AS not_null_ip,
           count_if(endpoint IS NULL) AS not_null_endpoint, count_if(status IS NULL) AS not_null_status,
           count_if("timestamp" IS NULL) AS not_null_timestamp,
           count_if(execution_time IS NULL) AS not_null_execution_time,
           count_if(ingested_at IS NULL) AS not_null_ingested_at,
           count_if(length(ip) > 45) AS length_ip, count_if(length(endpoint) > 255) AS length_endpoint,
           count_if(length(etl_run_id) > 36) AS length_etl_run_id,
           count_if(status NOT IN (200, 404, 500)) AS check_status,
           count_if(execution_time < 0) AS check_execution_time,
           count_if(rows_scanned < 0) AS check_rows_scanned,
           count_if(joins_count < 0) AS check_joins_count,
           count(id) - count(DISTINCT id) AS primary_key
    FROM system_logs
  ) ON COLUMNS(*) INTO NAME constraint_name VALUE violations
),
em AS (
  UNPIVOT (
    SELECT count_if(run_id IS NULL) AS not_null_run_id, count_if(source_type IS NULL) AS not_null_source_type,
           count_if(total_rows IS NULL) AS not_null_total_rows,
           count_if(inserted_rows IS NULL) AS not_null_inserted_rows,
           count_if(rejected_rows IS NULL) AS not_null_rejected_rows,
           count_if(load_time IS NULL) AS not_null_load_time,
           count_if(length(run_id) > 36) AS length_run_id, count_if(length(source_type) > 20) AS length_source_type,
           count_if(length(notes) > 500) AS length_notes,
           count_if(total_rows < 0) AS check_total_rows, count_if(inserted_rows < 0) AS check_inserted_rows,
           count_if(rejected_rows < 0) AS check_rejected_rows,
           count_if(source_type NOT IN ('csv', 'api', 'batch', 'manual')) AS check_source_type,
           count(run_id) - count(DISTINCT run_id) AS primary_key
    FROM etl_metrics
  ) ON COLUMNS(*) INTO NAME constraint_name VALUE violations
),
rl AS (
  UNPIVOT (
    SELECT count_if(id IS NULL) AS not_null_id, count_if(etl_run_id IS NULL) AS not_null_etl_run_id,
           count_if(source_type IS NULL) AS not_null_source_type,
           count_if(line_number IS NULL) AS not_null_line_number, count_if(reason IS NULL) AS not_null_reason,
           count_if(raw_payload IS NULL) AS not_null_raw_payload, count_if(created_at IS NULL) AS not_null_created_at,
           count_if(length(etl_run_id) > 36) AS length_etl_run_id,
           count_if(length(source_type) > 20) AS length_source_type, count_if(length(reason) > 100) AS length_reason,
           count(id) - count(DISTINCT id) AS primary_key,
           count_if(etl_run_id IS NOT NULL AND etl_run_id NOT IN (SELECT run_id FROM etl_metrics WHERE run_id IS NOT NULL))
             AS foreign_key_etl_run_id
    FROM rejected_logs
  ) ON COLUMNS(*) INTO NAME constraint_name VALUE violations
),
ar AS (
  UNPIVOT (
    SELECT count_if(id IS NULL) AS not_null_id, count_if(ip IS NULL) AS not_null_ip,
           count_if(endpoint IS NULL) AS not_null_endpoint, count_if(status IS NULL) AS not_null_status,
           count_if("timestamp" IS NULL) AS not_null_timestamp,
           count_if(execution_time IS NULL) AS not_null_execution_time,
           count_if(ingested_at IS NULL) AS not_null_ingested_at, count_if(archived_at IS NULL) AS not_null_archived_at,
           count_if(length(ip) > 45) AS length_ip, count_if(length(endpoint) > 255) AS length_endpoint,
           count_if(length(etl_run_id) > 36) AS length_etl_run_id,
           count(id) - count(DISTINCT id) AS primary_key
    FROM system_logs_archive
  ) ON COLUMNS(*) INTO NAME constraint_name VALUE violations
),
cf AS (
  UNPIVOT (
    SELECT count_if(config_id IS NULL) AS not_null_config_id, count_if(metric_name IS NULL) AS not_null_metric_name,
           count_if(threshold_value IS NULL) AS not_null_threshold_value,
           count_if(comparison_operator IS NULL) AS not_null_comparison_operator,
           count_if(length(metric_name) > 100) AS length_metric_name,
           count_if(length(comparison_operator) > 10) AS length_comparison_operator,
           count(config_id) - count(DISTINCT config_id) AS primary_key
    FROM alert_threshold_config
  ) ON COLUMNS(*) INTO NAME constraint_name VALUE violations
),
al AS (
  UNPIVOT (
    SELECT count_if(alert_id IS NULL) AS not_null_alert_id,
           count_if(length(endpoint) > 255) AS length_endpoint, count_if(length(metric_name) > 100) AS length_metric_name,
           count_if(length(severity) > 20) AS length_severity,
           count(alert_id) - count(DISTINCT alert_id) AS primary_key
    FROM alerts
  ) ON COLUMNS(*) INTO NAME constraint_name VALUE violations
)
SELECT 'system_logs' AS table_name, constraint_name, CAST(violations AS BIGINT) AS violations FROM sl
UNION ALL SELECT 'etl_metrics', constraint_name, CAST(violations AS BIGINT) FROM em
UNION ALL SELECT 'rejected_logs', constraint_name, CAST(violations AS BIGINT) FROM rl
UNION ALL SELECT 'system_logs_archive', constraint_name, CAST(violations AS BIGINT) FROM ar
UNION ALL SELECT 'alert_threshold_config', constraint_name, CAST(violations AS BIGINT) FROM cf
UNION ALL SELECT 'alerts', constraint_name, CAST(violations AS BIGINT) FROM al
ORDER BY table_name, constraint_name
