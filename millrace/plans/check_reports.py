"""Reporting jobs over the stored results of scheduled data quality checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.monitoring import check_history as history
from millrace.monitoring.anomalies import HISTORY_LENGTH, Z_SCORE_THRESHOLD
from millrace.monitoring.reports import ReportStore
from millrace.quality.results import PER_CHECK, PER_TABLE, ResultStore, table_documents
from millrace.session import new_checkpoint_dir
from millrace.sources.tables import CHECK_RESULTS

AS_OF = datetime(2024, 1, 31)


def check_results_sink(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Append check results to ``PER_CHECK``, and one JSON document per table and run to ``PER_TABLE``."""
    store = ResultStore(spark, results_dir or new_checkpoint_dir(spark, "results"))
    results_df = store.append(PER_CHECK, CHECK_RESULTS.read(spark, data_dir).distinct())
    return store.append(PER_TABLE, table_documents(results_df))


def check_history(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    as_of: datetime = AS_OF,
    days_back: int = 7,
    executions: int = 30,
) -> DataFrame:
    """Write a JSON report of each check's recent history, overwriting the previous report."""
    summary_df = history.summarize_check_history(
        CHECK_RESULTS.read(spark, data_dir), as_of, days_back, executions
    )
    return ReportStore(report_dir or new_checkpoint_dir(spark, "reports")).store(
        "check_history", summary_df, "json"
    )


def recent_failures(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    as_of: datetime = AS_OF,
    days_back: int = 1,
) -> DataFrame:
    """Write a JSON alert for each check that failed or errored in the last ``days_back`` days."""
    alerts_df = history.build_failure_alerts(
        CHECK_RESULTS.read(spark, data_dir), as_of, days_back
    )
    return ReportStore(report_dir or new_checkpoint_dir(spark, "reports"), as_of).store(
        "alerts/failed_checks", alerts_df, "json"
    )


def metric_anomalies(
    spark: SparkSession,
    data_dir: str,
    length: int = HISTORY_LENGTH,
    deviations: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Flag anomalous metrics by their z-score against the same check's previous results."""
    scored_df = history.detect_metric_anomalies(
        CHECK_RESULTS.read(spark, data_dir), length, deviations
    )
    return scored_df.select(
        "result_id", "table_name", "check_name", "metric", "baseline", "z", "anomaly"
    )


def check_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each check's consecutive failures into incidents with start and resolution times."""
    return history.group_incidents(CHECK_RESULTS.read(spark, data_dir))
