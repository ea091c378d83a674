"""Gapless serial ids without a single-partition sort."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.frames import local_frame
from millrace.operators.sequences import SlicedWindow, running_sum

BLOCK_BITS = 16
MAX_BROADCAST_BLOCKS = 100_000


def with_serial_id(
    df: DataFrame,
    position: str,
    last_id: int = 0,
    name: str = "id",
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Prepend a serial id column starting at ``last_id + 1``, ordered by the unique integer column ``position``.

    Positions are split into blocks of ``2 ** block_bits``, which bounds the size of each window partition. A row's
    id is ``last_id`` plus the row count of all preceding blocks plus its row number within its block.
    """
    blocked_df = df.withColumn(
        "_block", F.shiftright(F.col(position).cast("bigint"), block_bits)
    )
    numbered_df = blocked_df.withColumn(
        "_number", F.row_number().over(Window.partitionBy("_block").orderBy(position))
    )
    serial_id = (F.col("_before") + F.col("_number") + last_id).alias(name)
    return (
        numbered_df.join(_compute_block_offsets(blocked_df), "_block")
        .select(serial_id, "*")
        .drop("_block", "_before", "_number")
    )


def _compute_block_offsets(blocked_df: DataFrame) -> DataFrame:
    """Return the number of rows preceding each block, with a broadcast hint unless there are too many blocks."""
    sizes_df = blocked_df.groupBy("_block").count()
    block_sizes = sorted(sizes_df.limit(MAX_BROADCAST_BLOCKS + 1).collect())
    if len(block_sizes) <= MAX_BROADCAST_BLOCKS:
        offsets = accumulate((size for _, size in block_sizes), initial=0)
        block_offsets = [
            (block, offset)
            for (block, _), offset in zip(block_sizes, offsets, strict=False)
        ]
        return F.broadcast(
            local_frame(
                blocked_df.sparkSession, block_offsets, "_block bigint, _before bigint"
            )
        )
    series_df = sizes_df.withColumn("series", F.lit("ids"))
    cumulative_df = SlicedWindow(series_df, ["series"], ["_block"]).annotate(
        series_df, through=running_sum("count")
    )
    return cumulative_df.selectExpr("_block", "through - count AS _before")
