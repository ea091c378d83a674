"""Candidate key and foreign key discovery."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from millrace.functions.sql_text import identifier, quote
from millrace.operators.frames import local_frame, union_by_name

MIN_RATIO = 0.9
KEY_SCHEMA = "key_columns string, size int, distinct_values bigint, is_unique boolean"

ColumnSet = tuple[str, ...]


def find_candidate_keys(
    df: DataFrame, columns: Sequence[str], min_ratio: float = MIN_RATIO
) -> DataFrame:
    """Return the minimal subsets of ``columns`` whose distinct count is at least ``min_ratio`` of the row count.

    Subsets are evaluated in order of size, with one scan per size. A subset is pruned if it contains a known key, or
    if the distinct counts of its own subsets prove that it cannot reach the threshold.
    """
    columns = sorted(columns)
    row_count = df.count()
    threshold = Fraction(str(min_ratio)) * row_count
    keys: dict[ColumnSet, int] = {}
    upper_bounds: dict[ColumnSet, int] = {}
    for size in range(1, len(columns) + 1 if row_count else 0):
        candidates = [
            names
            for names in combinations(columns, size)
            if not any(set(key) < set(names) for key in keys)
        ]
        if not candidates:
            break
        upper_bounds |= {
            names: _distinct_upper_bound(names, upper_bounds, row_count)
            for names in candidates
        }
        counts = _count_distinct(
            df, [names for names in candidates if upper_bounds[names] >= threshold]
        )
        upper_bounds |= counts
        keys |= {names: count for names, count in counts.items() if count >= threshold}
    key_rows = [
        (",".join(names), len(names), count, count == row_count)
        for names, count in keys.items()
    ]
    return local_frame(df.sparkSession, key_rows, KEY_SCHEMA)


def _distinct_upper_bound(
    names: ColumnSet, bounds: Mapping[ColumnSet, int], row_count: int
) -> int:
    if len(names) == 1:
        return row_count
    return min(
        bounds[names[:index] + names[index + 1 :]] * bounds[(name,)]
        for index, name in enumerate(names)
    )


def _count_distinct(
    df: DataFrame, column_sets: Sequence[ColumnSet]
) -> dict[ColumnSet, int]:
    """Return the exact distinct count of each column set, treating null as a value."""
    if not column_sets:
        return {}
    group_cols = sorted({name for names in column_sets for name in names})
    columns = {name: F.col(quote(name)) for name in group_cols}
    grouped = df.groupingSets(
        [[columns[name] for name in names] for names in column_sets], *columns.values()
    )
    counts = (
        grouped.agg(F.grouping_id().alias("_left_out"))
        .groupBy("_left_out")
        .count()
        .collect()
    )
    bitmasks = {name: 1 << index for index, name in enumerate(reversed(group_cols))}
    return {
        tuple(name for name in group_cols if not group_id & bitmasks[name]): count
        for group_id, count in counts
    }


def find_foreign_key_candidates(
    tables: Mapping[str, DataFrame], min_ratio: float = MIN_RATIO
) -> DataFrame:
    """Measure value overlap and parent uniqueness for each ordered pair of integer columns from different tables.

    A single shuffle across all columns finds which columns contain each value. Values that occur in the same set of
    columns are then aggregated together, which avoids pairwise table joins.
    """
    columns = [
        (table, field.name)
        for table, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, IntegralType)
    ]
    if len({table for table, _ in columns}) < 2:
        raise ValueError("at least two tables must have an integer column")
    indices = range(len(columns))
    values_df = union_by_name(
        tables[table]
        .selectExpr(f"{index} AS holder", f"bigint({identifier(name)}) AS value")
        .dropna()
        for index, (table, name) in enumerate(columns)
    )
    counts_df = values_df.groupBy("value").agg(
        *(F.expr(f"count_if(holder = {n}) AS cells_{n}") for n in indices)
    )
    membership_df = counts_df.groupBy(
        F.expr(f"array({', '.join(f'cells_{n} > 0' for n in indices)}) AS held")
    ).agg(
        F.count("*").alias("size"),
        F.expr(f"array({', '.join(f'sum(cells_{n})' for n in indices)}) AS cells"),
    )
    pairs = ", ".join(
        f"({a}, {b})"
        for a in indices
        for b in indices
        if columns[a][0] != columns[b][0]
    )
    placeholder_df = membership_df.sparkSession.sql("SELECT 0L AS size")
    metrics_df = (
        union_by_name([membership_df, placeholder_df])
        .selectExpr("*", f"inline(array({pairs})) AS (a, b)")
        .groupBy("a", "b")
        .agg(
            F.expr("sum(IF(held[a], size, 0)) AS child_values"),
            F.expr("sum(IF(held[a] AND held[b], size, 0)) AS shared_values"),
            F.expr(
                "try_divide(sum(IF(held[b], size, 0)), sum(cells[b])) AS parent_uniqueness"
            ),
        )
    )
    qualified_names = F.lit([f"{table}.{name}" for table, name in columns])
    is_match = (F.try_divide("shared_values", "child_values") >= min_ratio) & (
        F.col("parent_uniqueness") >= min_ratio
    )
    return metrics_df.select(
        F.get(qualified_names, "a").alias("child"),
        F.get(qualified_names, "b").alias("parent"),
        "child_values",
        "shared_values",
        "parent_uniqueness",
        F.coalesce(is_match, F.lit(False)).alias("candidate"),
    )
