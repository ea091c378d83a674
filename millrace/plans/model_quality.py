"""Jobs that evaluate the monitored models' predictions against ground truth labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.monitoring import performance
from millrace.monitoring.reports import ReportStore
from millrace.monitoring.revisions import ReportHistory
from millrace.session import new_checkpoint_dir
from millrace.sources.tables import GROUND_TRUTH, PREDICTIONS
from millrace.streaming.predictions import read_predictions_and_labels


def model_performance(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    threshold: float = performance.DROP_THRESHOLD,
) -> DataFrame:
    """Store each model's daily accuracy and F1, and alert on the days when either drops."""
    predictions_df, labels_df = read_predictions_and_labels(spark, data_dir)
    daily_metrics_df = performance.compute_daily_performance(
        predictions_df, labels_df, threshold
    )
    return ReportStore(
        report_dir or new_checkpoint_dir(spark, "reports")
    ).store_with_alerts("model_performance", daily_metrics_df)


def report_revisions(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    last_night: date | None = None,
    threshold: float = performance.DROP_THRESHOLD,
) -> DataFrame:
    """Backfill the nightly performance report through ``last_night`` and return every revision per model and day.

    ``last_night`` defaults to the date of the latest prediction or label. That day may be incomplete, so scheduled
    runs should pass a date that has already ended.
    """
    predictions_df = PREDICTIONS.read(spark, data_dir)
    labels_df = GROUND_TRUTH.read(spark, data_dir)
    timestamps_df = predictions_df.select("ts").union(labels_df.select("labeled_at"))
    history = ReportHistory(
        spark, report_dir or new_checkpoint_dir(spark, "report-history"), threshold
    )
    if last_night := last_night or timestamps_df.selectExpr("date(max(ts))").first()[0]:
        history.report_through(predictions_df, labels_df, last_night)
    return history.read()


def model_version_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions by the ranking quality and calibration of their scores."""
    version_cols = ["model_name", "model_version"]
    predictions_df, labels_df = read_predictions_and_labels(spark, data_dir)
    scores_df = predictions_df.select("prediction_id", *version_cols, "score")
    labeled_df = performance.with_labels(scores_df, labels_df)
    return performance.compute_ranking_metrics(
        labeled_df, version_cols, "score", like=scores_df
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily label coverage, label delay and the frequency of conflicting labels."""
    return performance.compute_label_coverage(
        PREDICTIONS.read(spark, data_dir), GROUND_TRUTH.read(spark, data_dir)
    )
