"""Monitor the freshness, lag and volume of change records.

Logs are passed as a mapping keyed by name and aggregated to one row per hour or day before any window function runs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.measures import total, verdict
from millrace.functions.times import (
    EPOCH,
    HOUR_MS,
    epoch_ms_to_date,
    epoch_hour,
    add_hours,
)
from millrace.monitoring.anomalies import (
    HISTORY_LENGTH,
    Z_SCORE_THRESHOLD,
    with_z_score,
)
from millrace.operators.changelog import RECORD_KEY, count_records
from millrace.operators.frames import union_by_name, union_with_label

PUBLISHED, HELD = "published", "held"
COMMIT_TIME_COLUMN = "record_value.source.ts_ms"
LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

Logs = Mapping[str, DataFrame]


@dataclass(frozen=True)
class ServiceLevel:
    """SLA thresholds for a landed log: maximum age of its latest record and minimum record count per 24 hours."""

    max_staleness_ms: int = HOUR_MS
    min_records_24h: int = 100


def get_record_times(logs: Logs) -> DataFrame:
    """Union the record keys and timestamps of all logs, labeled by ``table_name``."""
    return union_with_label(
        {
            name: log.select(*RECORD_KEY, "record_timestamp")
            for name, log in logs.items()
        },
        "table_name",
    )


def compute_service_level_history(
    logs: Logs,
    service_levels: Mapping[str, ServiceLevel],
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Evaluate each log's freshness and volume as of every full hour from ``start`` to ``end``."""
    start_hour = epoch_hour(start)
    end_hour = epoch_hour(end)
    lookback_start = start_hour - 24
    records = get_record_times(logs)
    # Only the latest timestamp matters for older records, so skip deduplicating and counting them.
    prior_latest = (
        records.where(F.col("record_timestamp") < lookback_start * HOUR_MS)
        .groupBy("table_name")
        .agg(
            F.lit(lookback_start - 1).cast("bigint").alias("hour"),
            F.max("record_timestamp").alias("newest"),
        )
    )
    hourly_window = Window.partitionBy("table_name").orderBy("hour")
    latest_ts = F.max("newest").over(
        hourly_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    metrics = union_by_name(
        [_count_records_by_hour(logs, lookback_start, end_hour), prior_latest]
    ).select(
        "table_name",
        "hour",
        add_hours(EPOCH, F.col("hour")).alias("as_of"),
        (F.col("hour") * HOUR_MS - latest_ts).alias("staleness_ms"),
        F.sum("records").over(hourly_window.rangeBetween(-24, -1)).alias("records_24h"),
    )

    def get_threshold(name: str) -> Column:
        thresholds = (
            F.when(
                F.col("table_name") == log_name, getattr(service_levels[log_name], name)
            )
            for log_name in logs
        )
        return F.coalesce(*thresholds)

    return (
        metrics.where(F.col("hour") >= start_hour)
        .drop("hour")
        .withColumn(
            "fresh",
            F.coalesce(
                F.col("staleness_ms") <= get_threshold("max_staleness_ms"), F.lit(False)
            ),
        )
        .withColumn("enough", F.col("records_24h") >= get_threshold("min_records_24h"))
        .withColumn("status", verdict(F.col("fresh") & F.col("enough")))
    )


def detect_volume_anomalies(
    logs: Logs,
    start: datetime,
    end: datetime,
    lookback_days: int = HISTORY_LENGTH,
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Score each hourly record count from ``start`` to ``end`` against the same hour on previous days."""
    counts = _count_records_by_hour(
        logs, epoch_hour(start) - 24 * lookback_days, epoch_hour(end)
    )
    same_hour_window = (
        Window.partitionBy("table_name", F.pmod("hour", F.lit(24)))
        .orderBy("hour")
        .rowsBetween(-lookback_days, -1)
    )
    history = counts.select(
        "table_name",
        add_hours(EPOCH, F.col("hour")).alias("hour_start"),
        "records",
        F.collect_list("records").over(same_hour_window).alias("history"),
    )
    return with_z_score(history, "records", lookback_days, threshold)


def with_commit_day(log: DataFrame) -> DataFrame:
    """Add the UTC commit date as ``day``, dropping records without a commit time."""
    return log.where(F.isnotnull(COMMIT_TIME_COLUMN)).withColumn(
        "day", epoch_ms_to_date(F.col(COMMIT_TIME_COLUMN))
    )


def compute_lag_quantiles(logs: Logs, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of commit-to-record lag per log and commit day."""
    lags = union_with_label(
        {name: _compute_lags(log) for name, log in logs.items()}, "table_name"
    )
    quantiles = F.percentile_approx("lag_ms", list(LAG_QUANTILES.values()), accuracy)
    return lags.groupBy("table_name", "day").agg(
        F.count("*").alias("records"),
        *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        F.max("lag_ms").alias("max_ms"),
    )


def compute_timeliness(
    log: DataFrame, max_lag_ms: int, min_percent: float
) -> DataFrame:
    """Compute the distinct record count, on-time count, maximum lag and publish status per commit day."""
    lags = _compute_lags(log).withColumn("is_on_time", F.col("lag_ms") <= max_lag_ms)
    daily_metrics = (
        count_records(lags, ["day", "is_on_time"], worst=(F.max, "lag_ms"))
        .groupBy("day")
        .agg(
            F.sum("records").alias("records"),
            F.expr("sum(IF(is_on_time, records, 0)) AS on_time"),
            F.max("worst").alias("max_lag_ms"),
        )
    )
    meets_sla = F.col("on_time") * 100 >= F.col("records") * min_percent
    return daily_metrics.withColumn(
        "status", F.when(meets_sla, PUBLISHED).otherwise(HELD)
    )


def _compute_lags(log: DataFrame) -> DataFrame:
    return with_commit_day(log).selectExpr(
        *RECORD_KEY, "day", f"record_timestamp - {COMMIT_TIME_COLUMN} AS lag_ms"
    )


def _count_records_by_hour(logs: Logs, start_hour: int, end_hour: int) -> DataFrame:
    """Return the distinct ``records`` count (0 if none) and ``newest`` timestamp per log and epoch hour in the range."""
    records = (
        get_record_times(logs)
        .where(
            F.col("record_timestamp").between(
                start_hour * HOUR_MS, (end_hour + 1) * HOUR_MS - 1
            )
        )
        .withColumn("hour", F.floor(F.col("record_timestamp") / HOUR_MS))
    )
    hourly_counts = count_records(
        records, ["table_name", "hour"], newest=(F.max, "record_timestamp")
    )
    hours = records.sparkSession.range(start_hour, end_hour + 1, 1, 1).toDF("hour")
    return (
        union_by_name(
            [
                hourly_counts,
                hours.withColumn("table_name", F.explode(F.lit(list(logs)))),
            ]
        )
        .groupBy("table_name", "hour")
        .agg(total("records").alias("records"), F.max("newest").alias("newest"))
    )
