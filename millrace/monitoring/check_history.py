"""Reports on stored data quality check results. Duplicate results are counted once."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.measures import ERROR, FAIL, PASS, is_failed_or_errored
from millrace.functions.times import in_time_range
from millrace.monitoring.anomalies import (
    HISTORY_LENGTH,
    Z_SCORE_THRESHOLD,
    with_z_score,
)
from millrace.operators.ranking import top_n_per_group
from millrace.operators.sequences import SlicedWindow, previous, running_sum
from millrace.sources.exchange import MICROSECOND_TIMESTAMP_FORMATS

CHECK_KEY = ("table_name", "column_name", "check_name")
RUN_ORDER = ("run_ts", "result_id")


def summarize_check_history(
    results: DataFrame, as_of: datetime, lookback_days: int, max_executions: int
) -> DataFrame:
    """Return each check's status counts and last result over its latest ``max_executions`` in the lookback window."""
    recent = _deduplicate_results(
        _filter_recent(results, as_of, lookback_days), "status", "metric"
    )
    latest = top_n_per_group(
        recent, CHECK_KEY, [F.desc(name) for name in RUN_ORDER], max_executions
    )
    status_by_column = {"passes": PASS, "failures": FAIL, "errors": ERROR}
    return latest.groupBy(*CHECK_KEY).agg(
        F.count("*").alias("executions"),
        *(
            F.count_if(F.col("status") == status).alias(name)
            for name, status in status_by_column.items()
        ),
        F.min("run_ts").alias("first_run"),
        F.max("run_ts").alias("last_run"),
        F.min_by("status", "rn").alias("last_status"),
        F.min_by("metric", "rn").alias("last_metric"),
    )


def build_failure_alerts(
    results: DataFrame, as_of: datetime, lookback_days: int
) -> DataFrame:
    """Build a JSON ``alert`` for each check that failed or errored in the lookback window, even if it has recovered."""
    failures = (
        _deduplicate_results(
            _filter_recent(results, as_of, lookback_days).where(is_failed_or_errored()),
            "status",
            "message",
        )
        .groupBy(*CHECK_KEY)
        .agg(
            F.count("*").alias("bad_results"),
            F.min("run_ts").alias("first_bad"),
            F.max("run_ts").alias("last_bad"),
            *(
                F.max_by(name, F.struct(*RUN_ORDER)).alias(name)
                for name in ("status", "message")
            ),
        )
    )
    return failures.withColumn(
        "alert",
        F.to_json(
            F.struct("*"),
            {**MICROSECOND_TIMESTAMP_FORMATS, "ignoreNullFields": "false"},
        ),
    )


def detect_metric_anomalies(
    results: DataFrame,
    history_length: int = HISTORY_LENGTH,
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Score each finite metric against the previous ``history_length`` values from the same check."""
    finite_df = results.where("abs(metric) < double('Infinity')")
    history = SlicedWindow(finite_df, CHECK_KEY, RUN_ORDER).trailing(
        _deduplicate_results(finite_df, "metric"), "metric", history_length, "history"
    )
    return with_z_score(history, "metric", history_length, threshold)


def group_incidents(results: DataFrame) -> DataFrame:
    """Group a check's consecutive failures and errors into one row per incident, with the time of the resolving pass.

    This is a gaps-and-islands query: an incident's results and its resolving pass share the same count of prior passes.
    """
    evaluated_df = results.where(F.col("status").isin(PASS, FAIL, ERROR)).withColumn(
        "bad", is_failed_or_errored()
    )
    pass_flag = F.expr("int(NOT bad)")
    annotated_df = SlicedWindow(evaluated_df, CHECK_KEY, RUN_ORDER).annotate(
        _deduplicate_results(evaluated_df, "bad"),
        passes=running_sum(pass_flag),
        follows_bad=previous("bad"),
    )
    incident_results = annotated_df.where("bad OR follows_bad")
    incidents = incident_results.groupBy(
        *CHECK_KEY, (F.col("passes") - pass_flag).alias("passes_before")
    ).agg(
        F.min(F.struct(*RUN_ORDER)).alias("first"),
        F.expr("max(run_ts) FILTER (WHERE bad) AS last_bad_at"),
        F.expr("max(run_ts) FILTER (WHERE NOT bad) AS resolved_at"),
        F.count_if("bad").alias("bad_results"),
    )
    return incidents.selectExpr(
        "first.result_id AS first_result_id",
        *CHECK_KEY,
        "first.run_ts AS started_at",
        "last_bad_at",
        "resolved_at",
        "bad_results",
    )


def _filter_recent(
    results: DataFrame, as_of: datetime, lookback_days: int
) -> DataFrame:
    return results.where(
        in_time_range("run_ts", as_of - timedelta(days=lookback_days), as_of)
    )


def _deduplicate_results(results: DataFrame, *columns: str) -> DataFrame:
    return results.select(*CHECK_KEY, *RUN_ORDER, *columns).distinct()
