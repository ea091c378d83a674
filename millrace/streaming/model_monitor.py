"""Daily model drift and performance report, updated incrementally from streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.measures import meets_threshold
from millrace.monitoring import drift
from millrace.monitoring.performance import (
    CONFUSION_CELLS,
    DROP_THRESHOLD,
    confusion_count_deltas,
    with_performance_metrics,
)
from millrace.operators.frames import local_frame, union_by_name
from millrace.session import run_concurrently
from millrace.sources.daily_table import (
    DailyTable,
    collect_epoch_days,
    build_day_filter,
)
from millrace.sources.merge_table import MergeTable
from millrace.sources.storage import scratch, table_path
from millrace.sources.tables import NUMERIC_FEATURES, PREDICTIONS, TEXT_FEATURES
from millrace.streaming.live_table import LiveTable
from millrace.streaming.predictions import (
    MONITORING_TABLE,
    latest_per_prediction,
    union_monitoring_events,
)

_MODEL_DAY_KEYS = ["model_name", "day"]
_MONITORED_COLUMNS = [*NUMERIC_FEATURES, "score"]
_DRIFT_COLUMNS = ["columns_scored", "columns_drifted", "score_psi"]
_ALERT_COLUMNS = ["data_alert", "prediction_alert", "performance_alert"]
_SUM_COLUMNS = ["predictions", *CONFUSION_CELLS]
# Per day, the IDs of the last batch that added predictions and the last batch that changed any count.
_BATCH_MARKER_COLUMNS = ["predicted_in", "changed_in"]


class ModelMonitor:
    """Ingests the monitoring streams into ``folder`` and maintains the daily ``report`` and JSON ``alerts``.

    Prediction features (keyed by day) and daily counts are stored alongside the monitoring table. A label moves one
    prediction between two confusion matrix cells, so it affects that day and the next. New predictions affect their
    own day and the following week, and are the only case in which features are read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self.report = DailyTable(spark, table_path(folder, "model_days"))
        self.alerts = DailyTable(spark, f"{folder}/alerts/model_days", "json")
        schema = StructType.fromDDL(f"{PREDICTIONS.schema}, day date")
        feature_schema = StructType(
            [
                schema[name]
                for name in (*_MODEL_DAY_KEYS, *_MONITORED_COLUMNS, *TEXT_FEATURES)
            ]
        )
        counts_ddl = ", ".join(
            [
                "model_name string",
                "day date",
                *(f"{name} bigint" for name in _SUM_COLUMNS + _BATCH_MARKER_COLUMNS),
            ]
        )
        self._table = partial(MergeTable, spark, expire=True)
        self._features = self._table(
            f"{folder}/features_by_day", feature_schema, lambda df: df, key="day"
        )
        self._counts = self._table(
            f"{folder}/counts_by_day",
            StructType.fromDDL(counts_ddl),
            _aggregate_daily_counts,
        )

    def follow(
        self,
        predictions: DataFrame,
        ground_truth: DataFrame,
        interval: str | None = None,
    ) -> DataFrame:
        """Process all available data and refresh the report once.

        If ``interval`` is set, refresh it after every batch until stopped instead.
        """
        events = union_monitoring_events(predictions, ground_truth)
        path = f"{self._folder}/{MONITORING_TABLE}"
        monitoring_table = self._table(
            path, events.schema, latest_per_prediction, key="prediction_id"
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._collect(monitoring_table, batch, batch_id)
            if interval:
                self.revise()

        if interval:
            self.revise()
        return LiveTable(
            events, path, process_batch, self._counts.has, self.revise
        ).catch_up(interval)

    def revise(self) -> DataFrame:
        """Recompute the days affected by batches since the last refresh and return the full report."""
        reported_batch_id = self.report.progress().get("batch")
        latest_batch_id = self._counts.last_batch()
        if reported_batch_id != latest_batch_id:
            with scratch(self._spark) as materialize:
                counts = materialize(_with_performance(self._counts.read()))
                since_batch_id = -1 if reported_batch_id is None else reported_batch_id
                prediction_days = collect_epoch_days(
                    counts.where(F.col("predicted_in") > since_batch_id)
                )
                drift_days = collect_epoch_days(counts) & _shift_days(
                    prediction_days, range(drift.REFERENCE_DAYS + 1)
                )
                stale_days = drift_days | collect_epoch_days(
                    counts.where(F.col("changed_in") > since_batch_id)
                )
                drift_dfs = [self._drift_of(drift_days)]
                if stale_days - drift_days:
                    drift_dfs.append(
                        self.report.read(stale_days - drift_days).select(
                            *_MODEL_DAY_KEYS, *_DRIFT_COLUMNS
                        )
                    )
                report_rows = materialize(
                    _evaluate_alerts(
                        counts.where(build_day_filter(stale_days)).join(
                            union_by_name(drift_dfs), _MODEL_DAY_KEYS
                        )
                    )
                )
                alerts = (
                    report_rows.unpivot(
                        _MODEL_DAY_KEYS, _ALERT_COLUMNS, "kind", "raised"
                    )
                    .where("raised")
                    .drop("raised")
                )
                self.alerts.replace_days(alerts, stale_days)
                self.report.replace_days(
                    report_rows, stale_days, {"batch": latest_batch_id}
                )
        return self.report.read()

    def _collect(
        self, monitoring_table: MergeTable, batch: DataFrame, batch_id: int
    ) -> None:
        """Merge a batch. The counts are committed last, so their commit marks the batch as complete."""
        with scratch(self._spark) as materialize:
            incoming = materialize(latest_per_prediction(batch))
            existing = monitoring_table.lookup(
                incoming.select("prediction_id"), before=batch_id
            )
            joined = incoming.join(
                existing.toDF("prediction_id", "known", "earlier"),
                "prediction_id",
                "left",
            ).selectExpr(
                "coalesce(known, details) AS details",
                "known IS NULL AS is_new",
                "IF(known IS NULL, NULL, earlier.label) AS earlier_label",
                "greatest(earlier, report).label AS label",
            )
            changed = joined.where(
                "details IS NOT NULL AND (is_new OR NOT label <=> earlier_label)"
            )
            changes = materialize(
                changed.selectExpr("*", "details.*", "date(details.ts) AS day").drop(
                    "details"
                )
            )
            count_deltas = changes.groupBy(*_MODEL_DAY_KEYS).agg(
                F.count_if("is_new").alias("predictions"),
                *confusion_count_deltas(),
                F.expr(f"max(IF(is_new, {batch_id}L, NULL)) AS predicted_in"),
                F.expr(f"{batch_id}L AS changed_in"),
            )
            features = changes.where("is_new").select(*self._features.schema.names)
            updates = [(monitoring_table, incoming), (self._features, features)]
            run_concurrently(
                self._spark,
                lambda update: update[0].merge(update[1], batch_id, combined=True),
                updates,
            )
            self._counts.merge(count_deltas, batch_id, combined=True)

    def _drift_of(self, days: set[int]) -> DataFrame:
        lookup_days = [
            (day,) for day in _shift_days(days, range(-drift.REFERENCE_DAYS, 1))
        ]
        keys = local_frame(self._spark, lookup_days, "number int").select(
            F.date_from_unix_date("number").alias("day")
        )
        feature_psi = F.when(F.col("column_name") != "score", F.col("psi"))
        daily_psi = drift.compute_daily_psi(
            self._features.lookup(keys),
            _MONITORED_COLUMNS,
            TEXT_FEATURES,
            build_day_filter(days),
        )
        return daily_psi.groupBy(*_MODEL_DAY_KEYS).agg(
            F.count(feature_psi).cast("int").alias("columns_scored"),
            F.count_if(feature_psi >= drift.COLUMN_THRESHOLD)
            .cast("int")
            .alias("columns_drifted"),
            F.expr("max(IF(column_name = 'score', psi, NULL)) AS score_psi"),
        )


def _shift_days(days: set[int], offsets: range) -> set[int]:
    return {day + offset for day in days for offset in offsets}


def _aggregate_daily_counts(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    batch_markers = (F.max(name).alias(name) for name in _BATCH_MARKER_COLUMNS)
    return counts.groupBy(*_MODEL_DAY_KEYS).agg(*sums, *batch_markers)


def _with_performance(counts: DataFrame) -> DataFrame:
    """Add daily performance metrics and ``alert``. A day is also marked as changed when its baseline day changes."""
    metrics = with_performance_metrics(
        counts.where("tp + fp + fn + tn > 0"), DROP_THRESHOLD
    )
    baseline_batch_id = (
        F.lag("changed_in")
        .over(Window.partitionBy("model_name").orderBy("day"))
        .alias("compared_in")
    )
    joined = counts.join(
        metrics.select(*_MODEL_DAY_KEYS, "accuracy", "f1", "alert", baseline_batch_id),
        _MODEL_DAY_KEYS,
        "left",
    )
    return joined.withColumn("changed_in", F.greatest("changed_in", "compared_in"))


def _evaluate_alerts(daily_metrics: DataFrame) -> DataFrame:
    conditions = (
        meets_threshold("share", drift.DATASET_THRESHOLD),
        meets_threshold("score_psi", drift.PREDICTION_THRESHOLD),
        F.coalesce("alert", F.lit(False)),
    )
    alert_columns = (
        condition.alias(name)
        for condition, name in zip(conditions, _ALERT_COLUMNS, strict=True)
    )
    with_drift_share = daily_metrics.withColumn(
        "share", F.try_divide("columns_drifted", "columns_scored")
    )
    return with_drift_share.select(
        *_MODEL_DAY_KEYS,
        "predictions",
        *_DRIFT_COLUMNS,
        "accuracy",
        "f1",
        *alert_columns,
    )
