"""Measure distribution drift between a reference period and a current period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.measures import finite_or_null, meets_threshold
from millrace.functions.sql_text import identifier, quote
from millrace.functions.times import (
    in_time_range,
    add_hours,
    timestamp_literal,
    seconds_between,
)
from millrace.operators.frames import melt, union_by_name
from millrace.operators.joins import summary_join
from millrace.operators.sequences import (
    SlicedWindow,
    lead_value,
    group_total,
    running_sum,
)

# Alert thresholds for feature PSI, the share of drifted features, and prediction score PSI.
COLUMN_THRESHOLD = 0.1
DATASET_THRESHOLD = 0.3
PREDICTION_THRESHOLD = 0.15
CURRENT_DAYS, REFERENCE_DAYS = 1, 7
BINS = 10
MIN_SHARE = 0.0001


@dataclass(frozen=True)
class Periods:
    """The current period ends at ``as_of``; the reference period ends where the current one begins."""

    as_of: datetime
    current_days: int = CURRENT_DAYS
    reference_days: int = REFERENCE_DAYS

    def select(self, predictions: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Select the given columns for both periods and add ``is_current``. Redelivered rows are not deduplicated."""
        current_start = self.as_of - timedelta(days=self.current_days)
        filtered_df = predictions.where(
            in_time_range(
                "ts", current_start - timedelta(days=self.reference_days), self.as_of
            )
        )
        is_current = (F.col("ts") >= timestamp_literal(current_start)).alias(
            "is_current"
        )
        return filtered_df.select(
            "prediction_id", "model_name", is_current, *map(quote, columns)
        )


def compute_psi_by_column(
    predictions: DataFrame,
    periods: Periods,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the population stability index (``psi``) per model and column, with the value count for each period.

    Each category is its own bin. Numeric values use ten equal-width bins over the reference range, plus underflow
    and overflow bins.
    """
    df = periods.select(predictions, [*numeric_cols, *categorical_cols]).withColumns(
        {name: finite_or_null(name) for name in numeric_cols}
    )
    return _compute_binned_psi(
        df.distinct(),
        df.where("NOT is_current"),
        ["model_name"],
        numeric_cols,
        categorical_cols,
    )


def compute_daily_psi(
    predictions: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    day_filter: Column,
) -> DataFrame:
    """Compute PSI as in ``compute_psi_by_column`` for each ``day`` matching ``day_filter``, against the preceding week.

    Predictions must already be deduplicated. A row is binned once for each day it contributes to, but only the bin
    counts are shuffled.
    """
    cleaned_df = predictions.withColumns(
        {name: finite_or_null(name) for name in numeric_cols}
    )
    exploded_df = cleaned_df.withColumn(
        "_ahead", F.explode(F.lit(list(range(REFERENCE_DAYS + 1))))
    )
    df = exploded_df.withColumns(
        {"day": F.date_add("day", "_ahead"), "is_current": F.col("_ahead") == 0}
    ).where(day_filter)
    return _compute_binned_psi(
        df,
        df.where("NOT is_current"),
        ["model_name", "day"],
        numeric_cols,
        categorical_cols,
    )


def compute_drift_share(
    scores: DataFrame, threshold: float = DATASET_THRESHOLD
) -> DataFrame:
    """Compute each model's share of drifted columns and an ``alert`` flag from per-column ``psi`` and ``drifted``."""
    return (
        scores.groupBy("model_name")
        .agg(
            F.expr("int(count(psi)) AS columns_scored"),
            F.expr("int(count_if(drifted)) AS columns_drifted"),
            F.expr("try_divide(count_if(drifted), count(psi)) AS drift_share"),
            F.expr(
                "array_join(sort_array(collect_list(IF(drifted, column_name, NULL))), ',') AS drifted_columns"
            ),
        )
        .withColumn("alert", meets_threshold("drift_share", threshold))
    )


def compute_psi_history(
    predictions: DataFrame,
    column: str,
    first_periods: Periods,
    last_as_of: datetime,
    step_hours: int,
) -> DataFrame:
    """Compute a column's PSI per model and ``as_of``, every ``step_hours`` from ``first_periods`` to ``last_as_of``.

    Each time slot of ``step_hours`` contributes to dozens of runs, but the reference range rarely changes between
    runs. A slot's values are therefore binned once per interval of consecutive runs with the same range, and only the
    bin counts are exploded to individual runs.
    """
    if 24 % step_hours:
        raise ValueError("step_hours must divide a day")
    current_slots = first_periods.current_days * 24 // step_hours
    total_slots = current_slots + first_periods.reference_days * 24 // step_hours
    last_run = (last_as_of - first_periods.as_of) // timedelta(hours=step_hours)
    elapsed_seconds = F.floor(
        seconds_between(timestamp_literal(first_periods.as_of), F.col("ts"))
    ).cast("bigint")
    slot = F.floor(elapsed_seconds / (step_hours * 3600))
    start = first_periods.as_of - timedelta(hours=total_slots * step_hours)
    values = (
        predictions.where(
            in_time_range(
                "ts",
                start,
                first_periods.as_of + timedelta(hours=last_run * step_hours),
            )
        )
        .select(
            "prediction_id",
            "model_name",
            slot.alias("slot"),
            finite_or_null(column).alias("number"),
        )
        .where("number IS NOT NULL")
    )
    run_intervals = _stretches(values, current_slots, total_slots, last_run)
    interval_keys = ["model_name", "slot", "first_run", "last_run"]
    counts = (
        summary_join(values.distinct(), run_intervals, ["model_name", "slot"], "inner")
        .groupBy(*interval_keys, _assign_bin("number", "low", "high").alias("value"))
        .count()
        .withColumn("run", F.explode(F.sequence("first_run", "last_run")))
    )
    all_runs = (
        predictions.select("model_name")
        .distinct()
        .selectExpr("*", f"explode(sequence(0L, {last_run})) AS run")
    )
    counts_by_run = (
        union_by_name([counts, all_runs])
        .groupBy("model_name", "run", "value")
        .agg(
            F.expr(f"sum(IF(run - slot > {current_slots}, count, 0)) AS reference"),
            F.expr(f"sum(IF(run - slot <= {current_slots}, count, 0)) AS current"),
        )
    )
    as_of = add_hours(first_periods.as_of, F.col("run") * step_hours).alias("as_of")
    scores = _aggregate_psi(counts_by_run, ["model_name", "run"])
    return scores.select("model_name", as_of, "reference_n", "current_n", "psi")


def compute_distribution_distances(
    predictions: DataFrame, periods: Periods, columns: Sequence[str]
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov (``ks``) and first ``wasserstein`` distances per model and numeric column."""
    keys = ["model_name", "column_name"]
    df = periods.select(predictions, columns)

    def unpivot(wide_df: DataFrame) -> DataFrame:
        return melt(
            wide_df,
            ["model_name", "is_current"],
            {name: finite_or_null(name) for name in columns},
        )

    cumulative_counts = SlicedWindow(unpivot(df), keys, ["value"]).annotate(
        _count_per_period(unpivot(df.distinct()), keys),
        reference_through=running_sum("reference"),
        current_through=running_sum("current"),
        reference_n=group_total("reference"),
        current_n=group_total("current"),
        next_value=lead_value("value"),
    )
    cdf_diff = "abs(try_divide(reference_through, reference_n) - try_divide(current_through, current_n))"
    return cumulative_counts.groupBy(*keys, "reference_n", "current_n").agg(
        F.expr(f"max({cdf_diff}) AS ks"),
        F.expr(f"sum({cdf_diff} * coalesce(next_value - value, 0)) AS wasserstein"),
    )


def _compute_binned_psi(
    df: DataFrame,
    reference_df: DataFrame,
    group_cols: Sequence[str],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute PSI per group and column of ``df``, deriving numeric bin edges from the range in ``reference_df``."""
    bin_exprs = {name: F.col(quote(name)) for name in categorical_cols}
    min_max_aggs = []
    for index, name in enumerate(numeric_cols):
        min_max_aggs += [
            F.expr(f"{agg}({identifier(name)}) AS _{agg}_{index}")
            for agg in ("min", "max")
        ]
        bin_exprs[name] = _assign_bin(
            identifier(name), f"_min_{index}", f"_max_{index}"
        )
    if numeric_cols:
        df = summary_join(
            df, reference_df.groupBy(*group_cols).agg(*min_max_aggs), group_cols
        )
    keys = [*group_cols, "column_name"]
    return _aggregate_psi(
        _count_per_period(melt(df, [*group_cols, "is_current"], bin_exprs), keys), keys
    )


def _assign_bin(value: str, low: str, high: str) -> Column:
    """Return a numeric value's bin label as a string. If the reference is constant, each value gets its own bin."""
    return F.expr(f"""
        CASE
            WHEN {value} IS NULL THEN NULL
            WHEN {low} = {high} THEN string({value} + 0D)
            WHEN {value} < {low} THEN 'below'
            WHEN {value} <= {high} THEN string(least(floor({BINS} * ({value} - {low}) / ({high} - {low})), {BINS - 1}))
            ELSE 'above'
        END""")


def _count_per_period(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each ``value`` in both periods. Nulls get a count of 0, so all-null groups stay in the result."""
    return values.groupBy(*keys, "value").agg(
        F.expr("count_if(value IS NOT NULL AND NOT is_current) AS reference"),
        F.expr("count_if(value IS NOT NULL AND is_current) AS current"),
    )


def _aggregate_psi(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the PSI contributions of each group's bins.

    Bins with identical reference and current counts contribute equally and are aggregated first, which keeps the
    window input small even for a column with billions of distinct values.
    """
    group_window = Window.partitionBy(*keys)
    merged_bins = counts.groupBy(*keys, "reference", "current").agg(
        F.count("*").alias("bins")
    )
    totals = merged_bins.withColumns(
        {
            f"{period}_n": F.sum(F.col(period) * F.col("bins")).over(group_window)
            for period in ("reference", "current")
        }
    )
    p, q = (
        f"greatest({period} / {period}_n, {MIN_SHARE}D)"
        for period in ("current", "reference")
    )
    psi_term = f"IF(reference_n > 0 AND current_n > 0, bins * ({p} - {q}) * ln({p} / {q}), NULL)"
    return totals.groupBy(*keys, "reference_n", "current_n").agg(
        F.expr(f"sum({psi_term}) AS psi")
    )


def _stretches(
    values: DataFrame, current_slots: int, total_slots: int, last_run: int
) -> DataFrame:
    """For each model and slot, find the intervals of consecutive runs that use the slot with the same reference range."""
    slot_runs = (
        values.groupBy("model_name", "slot")
        .agg(F.min("number").alias("least"), F.max("number").alias("greatest"))
        .selectExpr(
            "*",
            f"explode(sequence(greatest(slot + 1, 0), least(slot + {total_slots}, {last_run}))) AS run",
        )
    )
    in_reference = F.expr(f"run - slot > {current_slots}")
    run_window = Window.partitionBy("model_name", "run")
    ranges_df = slot_runs.withColumns(
        {
            "low": F.min(F.when(in_reference, F.col("least"))).over(run_window),
            "high": F.max(F.when(in_reference, F.col("greatest"))).over(run_window),
        }
    )
    range_keys = ["model_name", "slot", "low", "high"]
    interval_id = F.col("run") - F.row_number().over(
        Window.partitionBy(*range_keys).orderBy("run")
    )
    return (
        ranges_df.withColumn("series", interval_id)
        .groupBy(*range_keys, "series")
        .agg(F.min("run").alias("first_run"), F.max("run").alias("last_run"))
        .drop("series")
    )
