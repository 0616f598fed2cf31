"""Report jobs over a folder of table snapshots.

Each job reads what it needs from ``tables_dir`` (one ``<table>.parquet`` dataset per
table) and returns the report DataFrame; nothing is collected. Time-windowed jobs take
``as_of``, the moment treated as now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reqlens.config import DEFAULT_AS_OF
from reqlens.operators import alerting as A
from reqlens.operators import diagnostics as D
from reqlens.operators import feeds as F_
from reqlens.operators import incidents as INC
from reqlens.operators import ingestion as G
from reqlens.operators import percentiles as P
from reqlens.operators import quality as Q
from reqlens.operators import reports as R
from reqlens.operators import routes as RT
from reqlens.operators import tuning as T
from reqlens.operators import validation as V
from reqlens.operators.clean import clean_logs
from reqlens.sources.tables import STORE_SCHEMAS, read_table


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "system_logs")


def clean_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_logs(_logs(spark, tables_dir))


def total_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.total_requests(_logs(spark, tables_dir))


def success_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.success_rate(_logs(spark, tables_dir))


def error_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.error_rate(_logs(spark, tables_dir))


def not_found_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.not_found_rate(_logs(spark, tables_dir))


def avg_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.avg_latency(_logs(spark, tables_dir))


def sla_breach_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sla_breach_rate(_logs(spark, tables_dir))


def error_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.error_requests(_logs(spark, tables_dir))


def health_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.health_score(_logs(spark, tables_dir))


def top_endpoints_by_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_endpoints_by_traffic(_logs(spark, tables_dir))


def top_slow_endpoints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_slow_endpoints(_logs(spark, tables_dir))


def endpoint_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.endpoint_summary(_logs(spark, tables_dir))


def endpoint_risk_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.endpoint_risk_score(_logs(spark, tables_dir))


def hourly_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hourly_traffic(_logs(spark, tables_dir))


def peak_traffic_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.peak_traffic_hours(_logs(spark, tables_dir))


def daily_latency_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_latency_errors(_logs(spark, tables_dir))


def status_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.status_distribution(_logs(spark, tables_dir))


def latency_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latency_buckets(_logs(spark, tables_dir))


def feed_kpi_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return F_.feed_kpi_summary(_logs(spark, tables_dir))


def feed_daily_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return F_.feed_daily_trend(_logs(spark, tables_dir))


def feed_top_endpoints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return F_.feed_top_endpoints(_logs(spark, tables_dir))


def feed_slow_endpoints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return F_.feed_slow_endpoints(_logs(spark, tables_dir))


def feed_hourly_db_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return F_.feed_hourly_db_load(_logs(spark, tables_dir))


def slow_query_evidence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.slow_query_evidence(_logs(spark, tables_dir))


def high_load_evidence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.high_load_evidence(_logs(spark, tables_dir))


def join_heavy_evidence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.join_heavy_evidence(_logs(spark, tables_dir))


def recent_daily_trend_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return D.recent_daily_trend(_logs(spark, tables_dir), as_of)


def system_problem_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.system_problem_summary(_logs(spark, tables_dir))


def alert_severity_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.alert_severity_classes(_logs(spark, tables_dir))


def high_error_endpoints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.high_error_endpoints(_logs(spark, tables_dir))


def endpoint_action_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.endpoint_action_matrix(_logs(spark, tables_dir))


def hourly_bottlenecks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.hourly_bottlenecks(_logs(spark, tables_dir))


def heavy_minute_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.heavy_minute_buckets(_logs(spark, tables_dir))


def query_complexity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.query_complexity(_logs(spark, tables_dir))


def endpoint_root_cause_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.endpoint_root_cause(_logs(spark, tables_dir))


def rejection_actions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.rejection_actions(read_table(spark, tables_dir, "rejected_logs"))


def etl_delay_status_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return D.etl_delay_status(read_table(spark, tables_dir, "etl_metrics"), as_of)


def etl_run_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.etl_run_quality(read_table(spark, tables_dir, "etl_metrics"))


def etl_freshness_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return D.etl_freshness(read_table(spark, tables_dir, "etl_metrics"), as_of)


# Percentiles.

def latency_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.latency_percentiles(_logs(spark, tables_dir))


def endpoint_latency_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.endpoint_latency_percentiles(_logs(spark, tables_dir))


def approx_endpoint_latency_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_endpoint_latency_percentiles(_logs(spark, tables_dir))


# Health check and alerts, without writing anything.

def health_window_metrics_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return A.health_window_metrics(_logs(spark, tables_dir), as_of)


def alert_candidates_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return A.alert_candidates(_logs(spark, tables_dir), read_table(spark, tables_dir, "alerts"), as_of)


def configured_alert_rules_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return A.configured_alert_rules(_logs(spark, tables_dir), read_table(spark, tables_dir, "alert_threshold_config"), as_of)


def alert_history_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.alert_history_replay(spark, _logs(spark, tables_dir))


# Data quality.

def check_constraints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_constraints({name: read_table(spark, tables_dir, name) for name in STORE_SCHEMAS})


def etl_run_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.etl_run_reconciliation(
        read_table(spark, tables_dir, "etl_metrics"), _logs(spark, tables_dir),
        read_table(spark, tables_dir, "system_logs_archive"), read_table(spark, tables_dir, "rejected_logs"),
    )


# Validation of raw CSV records, before any load.

def validate_log_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_log_lines(read_table(spark, tables_dir, "log_lines"))


def typed_accepted_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.typed_accepted_logs(read_table(spark, tables_dir, "log_lines"))


def quarantine_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.quarantine_rejects(read_table(spark, tables_dir, "log_lines"))


# Tuning advice.

def performance_tuning_engine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.performance_tuning_engine(_logs(spark, tables_dir))


# Ingestion views.

def client_traffic_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.client_traffic_summary(_logs(spark, tables_dir))


def duplicate_load_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.duplicate_load_runs(_logs(spark, tables_dir))


def ingestion_lateness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.ingestion_lateness(_logs(spark, tables_dir))


def incident_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return INC.incident_windows(_logs(spark, tables_dir))


# Per API route.

def route_regressions_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return RT.route_regressions(_logs(spark, tables_dir), as_of)


def monthly_sla_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RT.monthly_sla_report(_logs(spark, tables_dir), read_table(spark, tables_dir, "system_logs_archive"))
