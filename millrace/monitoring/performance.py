"""Classifier performance metrics computed against delayed ground truth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.measures import finite_or_null, meets_threshold
from millrace.functions.times import seconds_between
from millrace.operators.quantiles import quantile
from millrace.operators.sequences import SlicedWindow, group_total, running_sum
from millrace.operators.skew import materialize_for_sampling

# A day-over-day drop of at least this much in accuracy or F1 raises an alert.
DROP_THRESHOLD = 0.05
# Maps each confusion matrix cell to (prediction is positive, label is positive).
CONFUSION_CELLS = {
    "tp": (True, True),
    "fp": (True, False),
    "fn": (False, True),
    "tn": (False, False),
}


def select_label_reports(ground_truth: DataFrame) -> DataFrame:
    """Select non-null labels as ``report`` structs; the maximum is the latest, with ties going to the greater label."""
    return ground_truth.where("label IS NOT NULL").selectExpr(
        "prediction_id", "struct(labeled_at, label) AS report"
    )


def with_labels(
    predictions: DataFrame, ground_truth: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate predictions and join the latest ``label``. Prune columns first, since all are shuffled."""
    labels = (
        select_label_reports(ground_truth)
        .groupBy("prediction_id")
        .agg(F.max("report")["label"].alias("label"))
    )
    return predictions.distinct().join(labels, "prediction_id", how)


def compute_daily_performance(
    predictions: DataFrame, ground_truth: DataFrame, threshold: float = DROP_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, accuracy, F1, their day-over-day drops and an ``alert`` flag per model and day."""
    valid_predictions = predictions.where("prediction IS NOT NULL").selectExpr(
        "prediction_id", "model_name", "date(ts) AS day", "prediction"
    )
    cell_counts = (
        F.count_if(_in_confusion_cell(cell, "label")).alias(cell)
        for cell in CONFUSION_CELLS
    )
    return with_performance_metrics(
        with_labels(valid_predictions, ground_truth)
        .groupBy("model_name", "day")
        .agg(*cell_counts),
        threshold,
    )


def confusion_count_deltas() -> list[Column]:
    """Return aggregates for the net change in each confusion count when ``label`` replaces ``earlier_label``."""
    return [
        (
            F.count_if(_in_confusion_cell(cell, "label"))
            - F.count_if(_in_confusion_cell(cell, "earlier_label"))
        ).alias(cell)
        for cell in CONFUSION_CELLS
    ]


def with_performance_metrics(
    counts: DataFrame, threshold: float, partition_cols: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Add accuracy, F1, their day-over-day drops and an ``alert`` flag to daily confusion counts."""
    metrics = counts.withColumns(
        {
            "accuracy": F.expr("(tp + tn) / (tp + fp + fn + tn)"),
            "f1": F.expr("try_divide(2 * tp, 2 * tp + fp + fn)"),
        }
    )
    day_window = Window.partitionBy(*partition_cols).orderBy("day")
    # Round so that floating-point error cannot hide a drop exactly equal to the threshold.
    drops = {
        f"{name}_drop": F.round(F.lag(name).over(day_window) - F.col(name), 9)
        for name in ("accuracy", "f1")
    }
    alert = meets_threshold("accuracy_drop", threshold) | meets_threshold(
        "f1_drop", threshold
    )
    return metrics.withColumns(drops).withColumn("alert", alert)


def compute_ranking_metrics(
    df: DataFrame, keys: Sequence[str], score_col: str, like: DataFrame | None = None
) -> DataFrame:
    """Compute ``positives``, ``negatives``, the exact ``auc``, ``mean_score`` and the ``brier`` score per group.

    Uses rows with a non-null ``label`` (1 is positive) and a finite score. AUC uses the running count of negatives
    scored below each positive, which avoids a pairwise join. See ``SlicedWindow`` for ``like``.
    """
    counts = (
        df.select(*keys, "label", finite_or_null(score_col).alias("value"))
        .where("label IS NOT NULL AND value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(
            F.expr("count_if(label = 1) AS hits"),
            F.expr("count_if(label != 1) AS misses"),
        )
    )
    score_window = SlicedWindow(
        (df if like is None else like).select(
            *keys, finite_or_null(score_col).alias("value")
        ),
        keys,
        ["value"],
    )
    return (
        score_window.annotate(counts, misses_through=running_sum("misses"))
        .groupBy(*keys)
        .agg(
            F.sum("hits").alias("positives"),
            F.sum("misses").alias("negatives"),
            F.expr(
                "try_divide(sum(hits * (misses_through - misses / 2)), double(sum(hits)) * sum(misses)) AS auc"
            ),
            F.expr("sum((hits + misses) * value) / sum(hits + misses) AS mean_score"),
            F.expr(
                "sum(hits * pow(1 - value, 2) + misses * pow(value, 2)) / sum(hits + misses) AS brier"
            ),
        )
    )


def compute_label_coverage(
    predictions: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Compute total, labelled and conflicting prediction counts and the exact median label delay per model and day."""
    keys = ["model_name", "day"]
    labels = (
        ground_truth.where("label IS NOT NULL")
        .groupBy("prediction_id")
        .agg(
            F.min("labeled_at").alias("first_at"),
            F.expr("min(label) != max(label) AS conflicting"),
        )
    )
    delay = seconds_between(F.col("ts"), F.col("first_at")).cast("double")
    delays = (
        predictions.select("prediction_id", "model_name", "ts")
        .distinct()
        .join(labels, "prediction_id", "left")
        .select(
            "model_name",
            F.col("ts").cast("date").alias("day"),
            delay.alias("value"),
            "conflicting",
        )
    )
    counts = delays.groupBy(*keys, "value").agg(
        F.count("*").alias("predictions"),
        F.count("value").alias("copies"),
        F.count_if("conflicting").alias("conflicting"),
    )
    counts = materialize_for_sampling(counts, "label-delays")
    return (
        SlicedWindow(counts, keys, ["value"])
        .annotate(counts, through=running_sum("copies"), size=group_total("copies"))
        .groupBy(*keys)
        .agg(
            F.sum("predictions").alias("predictions"),
            F.sum("copies").alias("labeled"),
            F.sum("conflicting").alias("conflicting"),
            quantile(0.5).alias("median_delay_s"),
        )
    )


def _in_confusion_cell(cell: str, label_col: str) -> Column:
    predicted_positive, actual_positive = CONFUSION_CELLS[cell]
    return F.expr(
        f"(prediction = 1) = {predicted_positive} AND ({label_col} = 1) = {actual_positive}"
    )
