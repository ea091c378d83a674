"""Ordered window functions that stay parallel on skewed data.

A standard window sorts each group in one task. ``SlicedWindow`` splits a hot group into consecutive slices,
evaluates the window in each slice, and merges the result with carry-over state from the other slices. That state
is one small row per slice, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.operators.frames import union_by_name
from millrace.operators.ranking import top_n_per_group
from millrace.operators.skew import find_hot_groups

START = Window.unboundedPreceding
END = Window.unboundedFollowing
_SLICE_KEY = ["_hot", "_slice"]


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the function over the rows of one slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice into the state that other slices need, given each row's sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over state from the slice summaries of its group."""
    merge: Callable[[Column, Column], Column]
    """Combines the results of ``within`` and ``across``; the latter is null if there is no carry-over state."""
    skips_null: str | None = None
    """A column whose null rows cannot affect the summary and can be filtered out before computing it."""


def _add(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own, carried)


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum within the group, including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(START, 0)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(START, -1)
        ),
        merge=_add,
    )


def group_total(value: Column | str) -> SlicedWindowFunction:
    """Return the sum over all rows of the group."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(START, END)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(START, END)
        ),
        merge=lambda own, carried: F.coalesce(carried, own),
    )


def _shifted_value(
    value: Column | str, offset_fn: Callable, boundary_fn: Callable
) -> SlicedWindowFunction:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in this slice.
    value_struct = F.named_struct(F.lit("value"), value)
    return SlicedWindowFunction(
        within=lambda window: offset_fn(value_struct).over(window),
        summary=lambda sort_key: boundary_fn(value_struct, sort_key),
        across=lambda summary, window: offset_fn(summary).over(window),
        merge=lambda own, carried: F.coalesce(own, carried)["value"],
    )


def previous(value: Column | str) -> SlicedWindowFunction:
    """Return the previous row's value (lag), or null on a group's first row."""
    return _shifted_value(value, F.lag, F.max_by)


def lead_value(value: Column | str) -> SlicedWindowFunction:
    """Return the next row's value (lead), or null on a group's last row."""
    return _shifted_value(value, F.lead, F.min_by)


def forward_fill(column: str) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.last(column, ignorenulls=True).over(
            window.rowsBetween(START, 0)
        ),
        summary=lambda sort_key: F.max_by(
            column, F.when(F.col(column).isNotNull(), sort_key)
        ),
        across=lambda summary, window: F.last(summary, ignorenulls=True).over(
            window.rowsBetween(START, -1)
        ),
        merge=F.coalesce,
        skips_null=column,
    )


class SlicedWindow:
    """A skew-aware window partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    The constructor samples ``like`` to choose slice boundaries. These do not affect the result, so ``like`` can be
    a cheaper DataFrame with similar keys, such as the input before deduplication, and one instance can be reused
    for several passes. ``order`` should be unique within a group, as for any window.
    """

    def __init__(
        self, like: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        if not keys or not order:
            raise ValueError("a sequence needs at least one key and one order column")
        self._keys, self._order = list(keys), list(order)
        self._hot = find_hot_groups(like, keys, order)

    def annotate(self, df: DataFrame, **window_fns: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function, using a single shuffle and sort."""
        return self._apply(df, window_fns)

    def trailing(
        self, df: DataFrame, column: str, n: int, output_col: str
    ) -> DataFrame:
        """Add an array of up to ``n`` values preceding each row, oldest first. Values must not be null."""

        def take_last_n(values: Column) -> Column:
            return F.reverse(F.slice(F.reverse(values), 1, n))

        def collect_sorted(sort_key: Column) -> Column:
            return F.sort_array(
                F.collect_list(F.struct(sort_key, F.col(column).alias("value")))
            )["value"]

        window_fn = SlicedWindowFunction(
            within=lambda window: F.collect_list(column).over(
                window.rowsBetween(-n, -1)
            ),
            summary=collect_sorted,
            across=lambda tail, window: F.flatten(
                F.collect_list(tail).over(window.rowsBetween(-n, -1))
            ),
            merge=lambda own, carried: F.when(carried.isNull(), own).otherwise(
                take_last_n(F.flatten(F.array(carried, own)))
            ),
        )
        return self._apply(df, {output_col: window_fn}, tail=n)

    def _apply(
        self,
        df: DataFrame,
        window_fns: Mapping[str, SlicedWindowFunction],
        tail: int | None = None,
    ) -> DataFrame:
        if self._hot is None:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {
                    name: fn.merge(fn.within(window), F.lit(None))
                    for name, fn in window_fns.items()
                }
            )
        carry_df = self._carried(
            self._hot.with_slice(self._hot.only(df), self._order), window_fns, tail
        )
        window = Window.partitionBy(*self._keys, "_slice").orderBy(*self._order)
        return (
            self._hot.with_slice(self._hot.mark(df), self._order)
            .withColumns({name: fn.within(window) for name, fn in window_fns.items()})
            .join(F.broadcast(carry_df), _SLICE_KEY, "left")
            .withColumns(
                {
                    name: fn.merge(F.col(name), F.col(f"_carry.{name}"))
                    for name, fn in window_fns.items()
                }
            )
            .drop(*_SLICE_KEY, "_cuts", "_carry")
        )

    def _carried(
        self,
        hot_df: DataFrame,
        window_fns: Mapping[str, SlicedWindowFunction],
        tail: int | None,
    ) -> DataFrame:
        """Compute the carry-over state: one row per slice of a hot group, so at most ``2 * MAX_CUTS`` rows."""
        if all(fn.skips_null for fn in window_fns.values()):
            not_null_filter = " OR ".join(
                f"{fn.skips_null} IS NOT NULL" for fn in window_fns.values()
            )
            all_slices_df = self._hot.groups.selectExpr(
                "_hot", "explode(sequence(0, _cuts)) AS _slice"
            )
            hot_df = union_by_name([hot_df.where(not_null_filter), all_slices_df])
        if tail:
            hot_df = top_n_per_group(
                hot_df,
                _SLICE_KEY,
                [F.desc(name) for name in self._order],
                tail,
                rank="_from_end",
            )
        sort_key = F.struct(*self._order)
        summary_df = hot_df.groupBy(*_SLICE_KEY).agg(
            *(fn.summary(sort_key).alias(name) for name, fn in window_fns.items())
        )
        window = Window.partitionBy("_hot").orderBy("_slice")
        carry = F.struct(
            *(
                fn.across(F.col(name), window).alias(name)
                for name, fn in window_fns.items()
            )
        )
        return summary_df.select(*_SLICE_KEY, carry.alias("_carry"))
