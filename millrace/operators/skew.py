"""Skew detection: find hot keys with too many rows for one task.

A small random sample determines only how work is partitioned. Results never depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millrace.operators.frames import estimate_input_bytes
from millrace.session import session_settings
from millrace.sources.storage import checkpoint_rows

# A hot key is split into slices of about this many rows.
SLICE_ROWS_SETTING = "spark.millrace.skew.sliceRows"
DEFAULT_SLICE_ROWS = 25_000
# Inputs below this size fit easily in one scan task, so sampling is skipped.
MIN_BYTES_SETTING = "spark.millrace.skew.minInputBytes"
DEFAULT_MIN_BYTES = 4 << 20

SAMPLES_PER_SLICE = 8
# Maximum total number of split points; beyond it, slices grow instead. This bounds the related broadcasts.
MAX_CUTS = 20_000
# A generous row size estimate, used to lower the sampling fraction for very large inputs up front.
STORED_ROW_BYTES = 200
UNKNOWN_BYTES = 2**63 - 1


@dataclass(frozen=True)
class HotGroups:
    """The skewed groups and the split points that divide them into slices.

    ``share`` is the estimated fraction of all rows in these groups. Groups and split points are constants in the
    query plan, so a retried task partitions its rows deterministically.
    """

    keys: Sequence[str]
    groups: DataFrame
    cuts: Column
    most_cuts: int
    share: float

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``_hot`` (index of the group's first split point) and ``_cuts`` (split point count); null if not hot."""
        return self._join(rows, "left")

    def only(self, rows: DataFrame) -> DataFrame:
        """Filter to the rows of hot groups, adding the same columns as ``mark``.

        Spark pushes a semi join below earlier shuffles on the same keys. This helps unless most rows are hot,
        in which case it is cheaper to reuse the shuffles of the plan that reads all rows.
        """
        return self._join(
            self._join(rows, "left_semi") if self.share < 0.5 else rows, "inner"
        )

    def with_slice(self, marked_df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add ``_slice``, the number of the group's split points at or before each marked row, using binary search."""
        marked_df = marked_df.withColumns(
            {"_slice": F.lit(0), "_position": _position(order)}
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = f"_slice + {1 << bit}"
            split_point = F.get(
                self.cuts,
                F.expr(f"IF({candidate} <= _cuts, _hot + {candidate} - 1, NULL)"),
            )
            slice_index = F.when(
                split_point <= F.col("_position"), F.expr(candidate)
            ).otherwise(F.col("_slice"))
            # Exploding a single-element array stops the optimizer from inlining each step into the next, which
            # would triple the expression size at every step. Unlike a lambda, it supports codegen.
            marked_df = marked_df.withColumn("_slice", F.explode(F.array(slice_index)))
        return marked_df.drop("_position")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        key_aliases = _key_names(self.keys)
        join_conditions = [
            F.col(key).eqNullSafe(F.col(alias))
            for key, alias in zip(self.keys, key_aliases, strict=True)
        ]
        return rows.join(F.broadcast(self.groups), join_conditions, how).drop(
            *key_aliases
        )


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> HotGroups | None:
    """Sample ``rows`` to find groups larger than one slice and the ``order`` values that split them evenly."""
    if is_small(rows):
        return None
    key_aliases = _key_names(keys)
    positions_df = rows.select(*keys, _position(order) if order else F.lit(0)).toDF(
        *key_aliases, "position"
    )
    summary_df = _choose_split_points(
        *_sample(positions_df.where("position IS NOT NULL")), key_aliases
    )
    summary_table = summary_df.toArrow()
    if not summary_table.num_rows:
        return None
    split_counts = summary_table["_cuts"].to_pylist()
    groups_table = summary_table.select([*key_aliases, "_cuts"]).append_column(
        "_hot", pa.array(accumulate(split_counts[:-1], initial=0))
    )
    split_points_json = (
        "["
        + ",".join(
            json_array[1:-1] for json_array in summary_table["listed"].to_pylist()
        )
        + "]"
    )
    return HotGroups(
        keys,
        groups=rows.sparkSession.createDataFrame(
            groups_table,
            summary_df.selectExpr(*key_aliases, "_cuts", "0 AS _hot").schema,
        ),
        cuts=F.from_json(
            F.lit(split_points_json),
            ArrayType(positions_df.schema["position"].dataType),
        ),
        most_cuts=max(split_counts),
        share=sum(summary_table["share"].to_pylist()),
    )


def override_slice_size(spark: SparkSession, rows: int) -> AbstractContextManager:
    """Temporarily set the slice size to ``rows`` for inputs of any size. Useful for large or expensive rows."""
    return session_settings(
        spark, {SLICE_ROWS_SETTING: str(rows), MIN_BYTES_SETTING: "0"}
    )


def materialize_for_sampling(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint an expensive DataFrame before sampling to avoid recomputing it. Small inputs are returned as is."""
    return rows if is_small(rows) else checkpoint_rows(rows, label)


def is_small(rows: DataFrame) -> bool:
    """Return whether a DataFrame's estimated input size is small enough for a single task."""
    return estimate_input_bytes(rows) < int(
        rows.sparkSession.conf.get(MIN_BYTES_SETTING, str(DEFAULT_MIN_BYTES))
    )


def _sample(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return a uniform sample of bounded size and the number of sampled rows per slice."""
    slice_rows = int(
        rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    fraction = samples_per_slice / slice_rows
    if 0 < (input_bytes := estimate_input_bytes(rows)) < UNKNOWN_BYTES:
        fraction = min(
            fraction, MAX_CUTS * samples_per_slice * STORED_ROW_BYTES / input_bytes
        )
    sample_df = rows.sample(fraction=fraction, seed=1).withColumn(
        "draw", F.rand(seed=1 << 32)
    )
    return (
        sample_df.orderBy("draw").limit(MAX_CUTS * samples_per_slice),
        samples_per_slice,
    )


def _choose_split_points(
    sample: DataFrame, samples_per_slice: int, keys: Sequence[str]
) -> DataFrame:
    """Return one row per hot group with its split points as JSON, one for every ``samples_per_slice`` sampled rows."""
    is_split_point = (
        F.row_number().over(Window.partitionBy(*keys).orderBy("position"))
        % samples_per_slice
        == 0
    )
    groups_df = (
        sample.withColumn("cut", F.when(is_split_point, F.col("position")))
        .groupBy(*keys)
        .agg(
            F.expr("int(count(cut)) AS _cuts"),
            F.expr("to_json(sort_array(collect_list(cut))) AS listed"),
            F.expr("count(*) AS sampled"),
        )
    )
    hot_groups = F.collect_list(F.when(F.col("_cuts") > 0, F.struct("*")))
    hot_groups_df = groups_df.agg(
        hot_groups.alias("hot"), F.sum("sampled").alias("in_all")
    ).selectExpr("inline(hot)", "in_all")
    return hot_groups_df.withColumn("share", F.col("sampled") / F.col("in_all"))


def _position(order: Sequence[str]) -> Column:
    """Combine the ``order`` columns into a single sort key."""
    return F.struct(*order) if len(order) > 1 else F.col(order[0])


def _key_names(keys: Sequence[str]) -> list[str]:
    return [f"_key_{index}" for index in range(len(keys))]
