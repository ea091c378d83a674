"""End-to-end monitoring jobs that read input, store results, and produce reports and alerts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.measures import FAIL
from millrace.functions.times import HOUR_MS, timestamp_literal
from millrace.monitoring.check_history import CHECK_KEY
from millrace.operators.frames import union_with_label
from millrace.plans import check_reports
from millrace.plans.streams import BATCHES
from millrace.quality import results, sweeps
from millrace.session import new_checkpoint_dir
from millrace.sources.storage import read_table
from millrace.sources.tables import GROUND_TRUTH, PREDICTIONS
from millrace.streaming.model_monitor import ModelMonitor
from millrace.streaming.runner import replay_table, replay_topic_source
from millrace.streaming.silences import InactivityMonitor

DATE_COLUMNS = {
    "raw_orders": "order_date",
    "predictions": "ts",
    "ground_truth": "labeled_at",
}


def model_monitor(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    batches: int = BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Ingest predictions and labels, then evaluate feature drift, score drift and performance per model and day.

    The report and alerts are overwritten only for the days affected by new rows. This happens once the job has caught
    up or, if ``interval`` is set, after every micro-batch.
    """
    target_dir = target_dir or new_checkpoint_dir(spark, "model-monitor")
    streams = (
        replay_table(spark, data_dir, table, batches, target_dir)
        for table in (PREDICTIONS, GROUND_TRUTH)
    )
    return ModelMonitor(spark, target_dir).follow(*streams, interval)


def silence_alerts(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    limit_ms: int = HOUR_MS,
    limits: Mapping[str, int] | None = None,
    batches: int = BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Monitor freshness of all topics, record each breach and its recovery or retraction, and list inactivity periods.

    ``limits`` overrides the threshold per topic. If ``interval`` is set, the job also raises an alert when no topic
    has delivered a message within the smallest threshold.
    """
    target_dir = target_dir or new_checkpoint_dir(spark, "silences")
    monitor = InactivityMonitor(spark, f"{target_dir}/watch", limit_ms, limits)
    return monitor.follow(
        replay_topic_source(spark, data_dir, batches, target_dir)("(?s).*"), interval
    )


def quality_monitor(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    date_columns: Mapping[str, str] = DATE_COLUMNS,
    as_of: datetime = check_reports.AS_OF,
) -> DataFrame:
    """Run quality checks per table and day, store the results, and report each check's history and alert status.

    Rows with a null date are assigned the ``as_of`` date. A result is stored only if none exists for that check and day.
    """
    store = results.ResultStore(
        spark, target_dir or new_checkpoint_dir(spark, "quality-monitor")
    )

    def run_daily_checks(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        day = F.coalesce(
            df[date_columns[table]].cast("date"), timestamp_literal(as_of).cast("date")
        )
        return sweeps.check_periods(df, day.cast("timestamp_ntz"))

    store.append_new(
        results.identified(
            union_with_label(
                {table: run_daily_checks(table) for table in date_columns}, "table_name"
            )
        )
    )
    history = check_reports.check_history(
        spark, store.folder, f"{store.folder}/reports", as_of
    )
    alerts = check_reports.recent_failures(
        spark, store.folder, f"{store.folder}/reports", as_of
    )
    return (
        store.read()
        .groupBy(*CHECK_KEY)
        .agg(
            F.count("*").alias("stored"),
            F.count_if(F.col("status") == FAIL).alias("stored_failures"),
        )
        .join(
            history.select(
                *CHECK_KEY, "executions", "failures", "last_status", "last_metric"
            ),
            list(CHECK_KEY),
            "left",
        )
        .join(
            alerts.select(*CHECK_KEY, F.lit(True).alias("alert")),
            list(CHECK_KEY),
            "left",
        )
        .fillna({"executions": 0, "failures": 0, "alert": False})
    )
