"""Helpers for applying Python functions to text in size-bounded Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.expressions import coalesce_to_empty
from millrace.operators.frames import repartition_if_small

Helper = TypeVar("Helper")

CHUNK_BYTES = 1 << 20


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``chunk_bytes`` of ``text``, not counting each chunk's first row."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            split_points = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
            for start, end in pairwise([0, *split_points.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    passthrough_cols: Sequence[Column | str],
    batch_fn: Callable[[pa.Array], Sequence],
    result_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to chunks of texts and return one row per document.

    The output has ``passthrough_cols`` followed by the columns that ``batch_fn`` returns, whose schema is
    ``result_ddl``. Null texts are passed as empty strings.
    """
    input_df = repartition_if_small(
        docs.select(*passthrough_cols, coalesce_to_empty("text"))
    )
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(result_schema).types
    schema = StructType(input_df.schema.fields[:-1] + result_schema.fields)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, chunk_bytes):
            results = [
                pa.array(col, dtype)
                for col, dtype in zip(batch_fn(chunk["text"]), arrow_types, strict=True)
            ]
            yield pa.record_batch([*chunk.columns[:-1], *results], names=schema.names)

    return input_df.mapInArrow(process_batches, schema)


def share(spark: SparkSession, obj: Helper) -> Broadcast[Helper]:
    """Broadcast an object with its class definition. Workers reuse their copy, and its caches, across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(obj),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.binary()).to_pylist()


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting ``values`` into consecutive segments of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def sum_segments(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(sizes), np.result_type(values, np.int64))
    sums[sizes > 0] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][sizes > 0], dtype=sums.dtype
    )
    return sums
