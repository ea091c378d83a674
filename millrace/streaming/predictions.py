"""Monitoring tables updated incrementally from the prediction and ground-truth streams."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.measures import is_missing
from millrace.functions.times import truncate_to_hour
from millrace.monitoring.performance import select_label_reports
from millrace.operators.frames import local_frame, union_by_name
from millrace.sources.files import exists
from millrace.sources.tables import (
    GROUND_TRUTH,
    NUMERIC_FEATURES,
    PREDICTIONS,
    TEXT_FEATURES,
)
from millrace.streaming.live_table import LiveTable, deduplicate_stream

MONITORING_TABLE = "labelled_predictions"
_HOURLY_SUM_COLUMNS = ("predictions", "incomplete", "bad_scores", "score_sum")


def build_monitoring_table(
    predictions: DataFrame, ground_truth: DataFrame, folder: str
) -> LiveTable:
    """Build a table with one row per prediction, holding its features and latest ``label`` and ``labeled_at``.

    A label that arrives before its prediction is stored, and becomes visible once the prediction arrives.
    """
    events = union_monitoring_events(predictions, ground_truth)
    return LiveTable.merging(
        events,
        folder,
        latest_per_prediction,
        _flatten_labelled_predictions,
        key="prediction_id",
    )


def read_predictions_and_labels(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read predictions and ground truth from the monitoring table in ``folder``, falling back to the source tables."""
    if not exists(spark, f"{folder}/{MONITORING_TABLE}"):
        return PREDICTIONS.read(spark, folder), GROUND_TRUTH.read(spark, folder)
    rows = read_predictions(spark, folder)
    return rows.drop("label", "labeled_at"), rows.select(
        "prediction_id", "label", "labeled_at"
    )


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the monitoring table in ``folder``, falling back to the source predictions table."""
    if not exists(spark, f"{folder}/{MONITORING_TABLE}"):
        return PREDICTIONS.read(spark, folder)
    empty_inputs = (
        local_frame(spark, [], table.schema) for table in (PREDICTIONS, GROUND_TRUTH)
    )
    return build_monitoring_table(*empty_inputs, f"{folder}/{MONITORING_TABLE}").read()


def union_monitoring_events(
    predictions: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Union both streams. Each row has a ``prediction_id`` and either prediction ``details`` or a label ``report``."""
    details = F.struct(
        *(name for name in predictions.columns if name != "prediction_id")
    )
    return union_by_name(
        [
            predictions.select("prediction_id", details.alias("details")),
            select_label_reports(ground_truth),
        ]
    )


def latest_per_prediction(rows: DataFrame) -> DataFrame:
    """Return one row per prediction, with its details and latest label report where available."""
    return rows.groupBy("prediction_id").agg(
        F.first("details", ignorenulls=True).alias("details"),
        F.max("report").alias("report"),
    )


def _flatten_labelled_predictions(stored: DataFrame) -> DataFrame:
    return stored.where("details IS NOT NULL").select(
        "prediction_id", "details.*", "report.label", "report.labeled_at"
    )


def hourly_quality(
    predictions: DataFrame,
    folder: str,
    features: Sequence[str] = NUMERIC_FEATURES + TEXT_FEATURES,
) -> LiveTable:
    """Build a table of data quality metrics per model and hour.

    Reports the number of predictions, how many have missing features or invalid scores, and the mean valid score.
    Redelivered rows are deduplicated, and late rows update their event-time hour.
    """
    valid_score = F.when(F.col("score").between(0, 1), F.col("score"))
    metrics = predictions.select(
        "prediction_id",
        "model_name",
        truncate_to_hour(F.col("ts")).alias("hour_start"),
        F.lit(1).cast("bigint").alias("predictions"),
        reduce(or_, (is_missing(predictions.schema[name]) for name in features))
        .cast("bigint")
        .alias("incomplete"),
        valid_score.isNull().cast("bigint").alias("bad_scores"),
        valid_score.alias("score_sum"),
    )

    def sum_by_hour(rows: DataFrame) -> DataFrame:
        return rows.groupBy("model_name", "hour_start").agg(
            *(F.sum(name).alias(name) for name in _HOURLY_SUM_COLUMNS)
        )

    def with_mean_score(stored: DataFrame) -> DataFrame:
        mean = F.expr("try_divide(score_sum, predictions - bad_scores)")
        return stored.withColumn("mean_score", mean).drop("score_sum")

    return LiveTable.merging(
        deduplicate_stream(metrics).drop("prediction_id"),
        folder,
        sum_by_hour,
        with_mean_score,
    )
