"""Incremental column metrics, computed from small persisted daily summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.measures import finite_or_null
from millrace.operators.frames import melt


def compute_daily_summaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, min, max, mean and sum of squared deviations of finite values per ``day`` and numeric column."""
    return (
        melt(df, ["day"], {name: finite_or_null(name) for name in columns})
        .groupBy("day", "column_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count("value").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean"),
            F.expr("var_pop(value) * count(value) AS squares"),
        )
    )


def compute_cumulative_metrics(summaries_df: DataFrame) -> DataFrame:
    """Compute cumulative metrics through the end of each day, using only the daily summaries.

    Variances are merged as in Chan, Golub and LeVeque (1979): each day contributes its sum of squared deviations plus
    a correction for the difference between its mean and the previous cumulative mean. Unlike a running sum of
    squared values, this avoids catastrophic cancellation.
    """
    day_window = Window.partitionBy("column_name").orderBy("day")
    cumulative_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    cumulative_df = summaries_df.withColumns(
        {
            "all_n": F.sum("n").over(cumulative_window),
            "all_sum": F.sum(F.col("n") * F.col("mean")).over(cumulative_window),
        }
    ).withColumn("all_mean", F.try_divide("all_sum", "all_n"))
    delta = F.col("mean") - F.lag("all_mean").over(day_window)
    m2_increment = F.col("squares") + F.coalesce(
        delta * delta * F.expr("try_divide(n, all_n) * (all_n - n)"), F.lit(0)
    )
    row_count = F.sum("row_count").over(cumulative_window)
    return cumulative_df.withColumn("added", m2_increment).select(
        "day",
        "column_name",
        row_count.alias("row_count"),
        F.col("all_n").alias("n"),
        (F.col("all_n") / row_count).alias("completeness"),
        F.min("min_value").over(cumulative_window).alias("min_value"),
        F.max("max_value").over(cumulative_window).alias("max_value"),
        F.col("all_mean").alias("mean"),
        F.sqrt(
            F.try_divide(F.sum("added").over(cumulative_window), F.col("all_n") - 1)
        ).alias("std"),
    )
