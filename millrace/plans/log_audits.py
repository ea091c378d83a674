"""Jobs that audit CDC topics and change logs for missing records, schema drift, lag, volume anomalies and hot keys."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.models.payments import PAYER_ID_COLUMN
from millrace.monitoring import delivery
from millrace.monitoring.delivery import ServiceLevel
from millrace.operators import changelog, sketches
from millrace.session import new_checkpoint_dir
from millrace.sources.files import list_names, set_aside
from millrace.sources.storage import replace_partitions, table_path, write_table
from millrace.sources.tables import (
    PAYMENT_CHANGES,
    TOPIC_MESSAGES,
    TOPIC_ROWS,
    USER_CHANGES,
    read_all_columns,
)
from millrace.streaming.validation import profile_observed_fields

log = logging.getLogger(__name__)


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, replayed and out-of-order records in each partition of both change logs."""
    return changelog.audit_offsets(
        delivery.get_record_times(_read_logs(spark, data_dir)), "table_name"
    )


def chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment changes that are inconsistent with the previous change, a sign of missing or duplicate events."""
    changes_df = changelog.extract_row_changes(PAYMENT_CHANGES.read(spark, data_dir))
    return changelog.find_inconsistent_changes(changes_df).withColumnRenamed(
        "id", "payment_id"
    )


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's observed fields and types, when they first appeared, and whether they are declared."""
    return profile_observed_fields(TOPIC_MESSAGES.read(spark, data_dir), TOPIC_ROWS)


def sla_check(
    spark: SparkSession,
    data_dir: str,
    first_as_of: datetime = datetime(2024, 1, 2),
    last_as_of: datetime = datetime(2024, 2, 1),
    levels: Mapping[str, ServiceLevel] | None = None,
) -> DataFrame:
    """Run hourly freshness and volume checks on both change logs. ``levels`` overrides the SLA per table."""
    logs = _read_logs(spark, data_dir)
    slas = {**dict.fromkeys(logs, ServiceLevel()), **(levels or {})}
    return delivery.compute_service_level_history(logs, slas, first_as_of, last_as_of)


def sla_gated_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_lag_ms: int = 300_000,
    min_percent: float = 95,
) -> DataFrame:
    """Publish the payment log's daily partitions that meet the latency SLA, and report those that are held back.

    A held partition stays in the landing area. If an earlier run published it, its rows are moved from the warehouse
    table to ``withdrawn_payments`` in ``warehouse_dir``.
    """
    warehouse_dir = warehouse_dir or new_checkpoint_dir(spark, "warehouse")
    landing_df = read_all_columns(spark, data_dir, PAYMENT_CHANGES.name)
    path = table_path(warehouse_dir, "published_payments")
    sla_results_df = write_table(
        delivery.compute_timeliness(landing_df, max_lag_ms, min_percent),
        warehouse_dir,
        "delivery_verdicts",
    )
    held_days = sorted(
        day
        for (day,) in sla_results_df.where(F.col("status") == delivery.HELD)
        .select("day")
        .collect()
    )
    if held_days:
        log.warning("held back for late delivery: %s", ", ".join(map(str, held_days)))
    for partition in {f"day={day}" for day in held_days}.intersection(
        list_names(spark, path)
    ):
        set_aside(
            spark,
            f"{path}/{partition}",
            f"{warehouse_dir}/withdrawn_payments/withdrawn_ns={time.time_ns()}",
        )
    publishable_df = delivery.with_commit_day(landing_df).where(
        ~F.col("day").isin(held_days)
    )
    with changelog.use_small_splits(spark):
        published_df = replace_partitions(
            changelog.deduplicate_records(publishable_df, "day"),
            path,
            "day",
            sort_by=changelog.RECORD_KEY,
        )
    counts_df = published_df.groupBy("day").agg(F.count("*").alias("warehouse_rows"))
    return sla_results_df.join(counts_df, "day", "left").fillna(0, ["warehouse_rows"])


def volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = datetime(2024, 1, 8),
    last_hour: datetime = datetime(2024, 1, 31, 23),
) -> DataFrame:
    """Flag hourly record counts that are outliers compared with the same hour of day over the preceding week."""
    return delivery.detect_volume_anomalies(
        _read_logs(spark, data_dir), first_hour, last_hour
    )


def capture_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of the lag between the database commit and the record timestamp."""
    return delivery.compute_lag_quantiles(_read_logs(spark, data_dir))


def active_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct payer counts."""
    inserts_df = PAYMENT_CHANGES.read(spark, data_dir).where(
        F.col("record_value.op") == changelog.CREATE
    )
    payer_counts_df = sketches.distinct_over_days(
        delivery.with_commit_day(inserts_df).select("day", PAYER_ID_COLUMN), "user_id"
    )
    return payer_counts_df.toDF(
        "day", "records", "payers_day", "payers_week", "payers_to_date"
    )


def heavy_payers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Find the users who account for at least ``share`` of all payment records."""
    heavy_hitters_df = sketches.heavy_hitters(
        PAYMENT_CHANGES.read(spark, data_dir).select(PAYER_ID_COLUMN), "user_id", share
    )
    return heavy_hitters_df.toDF("user_id", "records_estimate", "total_records")


def _read_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        table.name: table.read(spark, data_dir)
        for table in (USER_CHANGES, PAYMENT_CHANGES)
    }
