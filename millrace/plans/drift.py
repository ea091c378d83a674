"""Jobs that monitor model features and predictions for drift."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.measures import meets_threshold
from millrace.monitoring import drift
from millrace.monitoring.drift import CURRENT_DAYS, REFERENCE_DAYS, Periods
from millrace.monitoring.joint_drift import predict_period_probabilities
from millrace.monitoring.performance import compute_ranking_metrics
from millrace.monitoring.reports import ReportStore
from millrace.session import new_checkpoint_dir
from millrace.sources.tables import NUMERIC_FEATURES, TEXT_FEATURES
from millrace.streaming.predictions import read_predictions

log = logging.getLogger(__name__)

AS_OF = datetime(2024, 1, 31)


def column_drift(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    as_of: datetime = AS_OF,
    current_days: int = CURRENT_DAYS,
    reference_days: int = REFERENCE_DAYS,
    threshold: float = drift.COLUMN_THRESHOLD,
) -> DataFrame:
    """Compute and store the population stability index (PSI) of each model's features against the reference period."""
    drift_df = _compute_feature_drift(
        spark, data_dir, Periods(as_of, current_days, reference_days), threshold
    )
    return _get_report_store(spark, report_dir, as_of).store("column_drift", drift_df)


def dataset_drift(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    as_of: datetime = AS_OF,
    column_threshold: float = drift.COLUMN_THRESHOLD,
    share_threshold: float = drift.DATASET_THRESHOLD,
) -> DataFrame:
    """Alert on each model whose share of drifted features reaches ``share_threshold``."""
    drift_share_df = drift.compute_drift_share(
        _compute_feature_drift(spark, data_dir, Periods(as_of), column_threshold),
        share_threshold,
    )
    return _get_report_store(spark, report_dir, as_of).store_with_alerts(
        "dataset_drift", drift_share_df
    )


def prediction_drift(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    as_of: datetime = AS_OF,
    threshold: float = drift.PREDICTION_THRESHOLD,
) -> DataFrame:
    """Alert on each model whose prediction scores for the last day have drifted from the preceding week."""
    psi_df = drift.compute_psi_by_column(
        read_predictions(spark, data_dir), Periods(as_of), ["score"]
    )
    report_df = psi_df.drop("column_name").withColumn(
        "alert", meets_threshold("psi", threshold)
    )
    return _get_report_store(spark, report_dir, as_of).store_with_alerts(
        "prediction_drift", report_df
    )


def drift_history(
    spark: SparkSession,
    data_dir: str,
    first_as_of: datetime = datetime(2024, 1, 9),
    last_as_of: datetime = datetime(2024, 2, 1),
    step_hours: int = 4,
    threshold: float = drift.PREDICTION_THRESHOLD,
) -> DataFrame:
    """Backfill every scheduled run of the prediction drift check in one job."""
    predictions_df = read_predictions(spark, data_dir)
    psi_df = drift.compute_psi_history(
        predictions_df, "score", Periods(first_as_of), last_as_of, step_hours
    )
    return psi_df.withColumn("alert", meets_threshold("psi", threshold))


def numeric_drift_distance(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    columns: Sequence[str] = (*NUMERIC_FEATURES, "score"),
) -> DataFrame:
    """Measure numeric column drift with exact Kolmogorov-Smirnov and Wasserstein distances, without binning."""
    return drift.compute_distribution_distances(
        read_predictions(spark, data_dir), Periods(as_of), columns
    )


def drift_classifier(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    as_of: datetime = AS_OF,
    folds: int = 5,
) -> DataFrame:
    """Train a domain classifier (last day vs. preceding week) and store its ROC AUC as each model's drift score."""
    features_df = (
        Periods(as_of)
        .select(read_predictions(spark, data_dir), NUMERIC_FEATURES + TEXT_FEATURES)
        .distinct()
    )
    report_store = _get_report_store(spark, report_dir, as_of)
    scored_df = report_store.store(
        "drift_probabilities",
        predict_period_probabilities(
            features_df, NUMERIC_FEATURES, TEXT_FEATURES, folds
        ),
    )
    labeled_df = scored_df.withColumn("label", F.col("is_current").cast("int"))
    metrics_df = compute_ranking_metrics(labeled_df, ["model_name"], "probability")
    for row in report_store.store(
        "classifier_drift", metrics_df.select("model_name", "auc")
    ).collect():
        log.info("drift score of %s: %s", row.model_name, row.auc)
    return scored_df


def _compute_feature_drift(
    spark: SparkSession, data_dir: str, periods: Periods, threshold: float
) -> DataFrame:
    psi_df = drift.compute_psi_by_column(
        read_predictions(spark, data_dir), periods, NUMERIC_FEATURES, TEXT_FEATURES
    )
    return psi_df.withColumn("drifted", meets_threshold("psi", threshold))


def _get_report_store(
    spark: SparkSession, report_dir: str | None, as_of: datetime
) -> ReportStore:
    return ReportStore(report_dir or new_checkpoint_dir(spark, "reports"), as_of)
