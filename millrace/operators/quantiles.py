"""Exact numeric summary statistics that avoid sorting or processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.frames import union_by_name
from millrace.operators.joins import summary_join
from millrace.operators.sequences import SlicedWindow, group_total, running_sum
from millrace.operators.skew import HotGroups, find_hot_groups
from millrace.sources.storage import checkpoint_rows


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], shares: Iterable[float]
) -> DataFrame:
    """Compute each group's cumulative distribution of non-null ``value``, exact around the quantiles at ``shares``.

    Returns one row per distinct value: ``copies`` is its frequency, ``through`` is the inclusive cumulative count,
    and ``size`` and ``sum`` are group totals. In a hot group, a slice that contains none of the quantiles is never
    shuffled; it is replaced by one summary row with its mean and its sum of squared deviations, ``squares``.
    """
    values_df = df.where(F.col("value").isNotNull())
    summary_dfs = []
    if hot_groups := find_hot_groups(values_df, keys, ["value"]):
        pruned_slices_df = _slices_without_quantile(values_df, hot_groups, shares)
        sliced_df = hot_groups.with_slice(hot_groups.mark(values_df), ["value"])
        values_df = summary_join(
            sliced_df,
            pruned_slices_df.select("_hot", "_slice"),
            ["_hot", "_slice"],
            "left_anti",
        )
        summary_dfs = [pruned_slices_df.select(*keys, "value", "copies", "squares")]
    counts_df = values_df.groupBy(*keys, "value").agg(
        F.count("*").alias("copies"), F.lit(0.0).alias("squares")
    )
    if not hot_groups:
        return _with_running_counts(counts_df, keys, "value")
    # Slices grow on very large inputs, so re-slice the remaining rows to avoid one oversized window partition.
    remaining_df = checkpoint_rows(union_by_name([counts_df, *summary_dfs]), "values")
    return SlicedWindow(remaining_df, keys, ["value"]).annotate(
        remaining_df,
        through=running_sum("copies"),
        size=group_total("copies"),
        sum=group_total(F.expr("copies * value")),
    )


def quantile(share: float) -> Column:
    """Aggregate ``compute_cumulative_counts`` output to the linearly interpolated value at rank ``share * (size - 1)``."""
    rank = _quantile_rank_sql(share)
    lower = f"min(IF(through > floor({rank}), value, NULL))"
    upper = f"min(IF(through > ceil({rank}), value, NULL))"
    return F.expr(
        f"IF({lower} = {upper}, {lower}, {lower} + max({rank} % 1) * ({upper} - {lower}))"
    )


def mean() -> Column:
    """Aggregate ``compute_cumulative_counts`` output to the mean."""
    return F.expr("max(sum / size)")


def sample_stddev() -> Column:
    """Aggregate ``compute_cumulative_counts`` output to the sample standard deviation (null for a single value)."""
    return F.expr(
        "sqrt(try_divide(sum(squares + copies * pow(value - sum / size, 2)), sum(copies) - 1))"
    )


def _quantile_rank_sql(share: float) -> str:
    return f"{float(share)}D * (size - 1)"


def _with_running_counts(
    counts_df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(order)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "through": F.sum("copies").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "size": F.sum("copies").over(unbounded_window),
            "sum": F.sum(F.col("copies") * F.col("value")).over(unbounded_window),
        }
    )


def _slices_without_quantile(
    values_df: DataFrame, hot_groups: HotGroups, shares: Iterable[float]
) -> DataFrame:
    slices_df = (
        hot_groups.with_slice(hot_groups.only(values_df), ["value"])
        .groupBy(*hot_groups.keys, "_hot", "_slice")
        .agg(
            # Clamp the mean to the slice's range so rounding error cannot sort it among other slices' values.
            F.expr("least(greatest(avg(value), min(value)), max(value)) AS value"),
            F.expr("count(*) AS copies"),
            F.expr("var_pop(value) * count(*) AS squares"),
        )
    )
    quantile_predicates = (
        f"(through > floor({_quantile_rank_sql(share)}) AND through - copies <= ceil({_quantile_rank_sql(share)}))"
        for share in shares
    )
    return checkpoint_rows(
        _with_running_counts(slices_df, ["_hot"], "_slice").where(
            f"NOT ({' OR '.join(quantile_predicates)})"
        ),
        "slices",
    )
