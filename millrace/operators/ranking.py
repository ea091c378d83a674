"""Top-N row selection, per table or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.sql_text import quote


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank: str = "rn",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the column ``rank``.

    Spark also applies the limit before the shuffle (for ``n`` up to its ``windowGroupLimitThreshold``), so
    a hot group contributes at most ``n`` rows per input partition.
    """
    ranked_df = rows.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(F.col(rank) <= n)


def newest_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values in each group."""
    return top_n_per_group(
        rows, keys, [F.desc(name) for name in order], 1, rank="_newest"
    ).drop("_newest")


def get_first_rows(
    rows: DataFrame, n: int = 5, order: Sequence[str] | None = None
) -> DataFrame:
    """Return the first ``n`` rows by ``order`` (all columns by default, nulls last), numbered in ``position``."""
    sort_cols = [F.col(quote(name)).asc_nulls_last() for name in order or rows.columns]
    top_df = rows.orderBy(*sort_cols).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("position"), "*"
    )
