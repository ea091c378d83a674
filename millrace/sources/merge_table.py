"""A keyed, merge-on-read Parquet table that is updated incrementally from numbered batches."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.sql_text import literal
from millrace.operators.frames import (
    estimate_input_bytes,
    local_frame,
    union_by_name,
    union_with_label,
)
from millrace.operators.joins import (
    MAX_BROADCAST_KEYS,
    MAX_SCREENED_KEYS,
    as_of_join,
    lookup_join,
    filter_by_keys,
    screen,
)
from millrace.operators.skew import is_small
from millrace.sources.batches import CommitStore

ROWS_PER_FILE, ROWS_PER_PAGE = 250_000, 1_000
# Maximum number of lookup keys to push down to the scan as a filter.
MAX_PUSHED_KEYS = 1_000
# File pruning and row prefiltering cost about as much per key as joining this many stored bytes.
JOINED_BYTES_PER_KEY = 32


class _Segment(NamedTuple):
    """A directory that holds the merged rows of an inclusive range of batches."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches-{self.first:09d}-{self.last:09d}"

    @property
    def ranges_name(self) -> str:
        return f"ranges-of-{self.name}"


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table whose contents are ``combine`` applied to all committed batches.

    ``combine`` reduces rows to the current rows per key. It must preserve the schema and give the same result
    whether applied incrementally or to all rows at once, as last-write-wins, sums and top-n do.

    Merge cost scales with the batch size, not the table size: the reduced batch becomes a new segment, and segments
    are combined on read. Every ``fan_in``-th merge also runs a tiered compaction of the recent segments, so both the
    number of segments to read and the number of times a row is rewritten grow logarithmically.
    Requires a single writer and increasing batch ids.

    ``key`` names a column that ``combine`` groups by. Segments are range-partitioned on it, so ``lookup`` can prune
    files and, for small key sets, skip Parquet pages. Disable ``in_ranges`` for tables that are only ever read in
    full.
    With ``expire``, superseded segments written by this instance are deleted at its next automatic compaction, which
    gives readers ``fan_in`` batches to finish.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    fan_in: int = 8
    key: str | None = None
    in_ranges: bool = True
    expire: bool = False

    def merge(self, df: DataFrame, batch_id: int, combined: bool = False) -> None:
        """Commit a batch atomically, creating the table if needed. A batch that was already merged is ignored.

        Pass ``combined=True`` to skip ``combine`` when it would leave ``df`` unchanged.
        """
        if self.has(batch_id):
            return
        self._add(df if combined else self.combine(df), _Segment(batch_id, batch_id))
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        if span > 1:
            self._commits.discard_own(self.superseded() if self.expire else [])
            self.compact(since=batch_id + 1 - span)

    def has(self, batch_id: int) -> bool:
        """Return whether this batch, or a later one, has been merged."""
        return self.last_batch() >= batch_id

    def last_batch(self) -> int:
        """Return the id of the last merged batch, or -1 if there is none."""
        return max((segment.last for segment in self._parts()), default=-1)

    def read(self, before: float = math.inf, revising: str | None = None) -> DataFrame:
        """Return the current rows or, with ``before`` set to the last batch id, the snapshot before that batch.

        If there are few enough changes since the oldest segment to prefilter by key, only the changes and the rows
        they may affect are combined. The rest of the table is not shuffled. If only some rows can update earlier ones,
        pass a SQL predicate that selects them as ``revising``; other rows then do not count as changes. The predicate
        must never evaluate to null.
        """
        paths = list(self._live_parts(before).values())
        if len(paths) <= 1:
            return self._scan(paths)
        changes_df = self._scan(paths[:-1])
        base_df = self._scan(paths[-1:])
        if revising:
            changes_df, base_df = changes_df.where(revising), union_by_name(
                [base_df, changes_df.where(f"NOT ({revising})")]
            )
        if not self.key or is_small(base_df) or changes_df.count() > MAX_SCREENED_KEYS:
            return self.combine(self._scan(paths))
        affected_df, unaffected_df = screen(base_df, changes_df.select(self.key))
        return union_by_name(
            [unaffected_df, self.combine(union_by_name([affected_df, changes_df]))]
        )

    def lookup(
        self, keys: DataFrame, before: float = math.inf, where: str = "true"
    ) -> DataFrame:
        """Return the rows matching ``keys`` in the snapshot preceding batch ``before``, which is stable on retry.

        ``where`` is an additional SQL predicate on ``key`` that is pushed down to the scan. A key set that is large
        relative to the table, as in a backfill, is joined directly without file pruning.
        """
        segments = self._live_parts(before)
        stored = self._scan(segments.values())
        if (
            self.key in keys.columns
            and self.in_ranges
            and segments
            and not is_small(stored)
        ):
            if self._joins_directly(stored, keys):
                # In a shuffled hash join, each task holds only its partition of the keys and streams the stored rows.
                lookup_keys = keys.distinct().hint("shuffle_hash")
                return self.combine(
                    lookup_join(
                        stored.where(where), lookup_keys, keys.columns, "left_semi"
                    )
                )
            stored = self._scan(self._files_with(keys, segments)).where(
                self._among(keys)
            )
        return self.combine(filter_by_keys(stored.where(where), keys))

    def compact(self, since: int = 0) -> None:
        """Compact the segments from batch ``since`` onward into one, without changing the table's contents."""
        segments = {
            segment: path
            for segment, path in self._live_parts().items()
            if segment.first >= since
        }
        if len(segments) > 1:
            self._add(
                self.combine(self._scan(segments.values())),
                _Segment(min(segments).first, max(segments).last),
            )

    def superseded(self) -> list[str]:
        """Return the paths that neither readers nor a retry of the last batch need, which are safe to expire."""
        required = self._live_parts()
        required |= self._live_parts(before=max(required).last) if required else {}
        required_names = {
            name for segment in required for name in (segment.name, segment.ranges_name)
        }
        return [
            path
            for name, path in self._commits.paths().items()
            if name not in required_names
        ]

    @cached_property
    def _commits(self) -> CommitStore:
        return CommitStore(self.spark, self.folder)

    def _add(self, df: DataFrame, segment: _Segment) -> None:
        options = {"maxRecordsPerFile": ROWS_PER_FILE if self.key else 0}
        if self.key and self.in_ranges:
            options["parquet.page.row.count.limit"] = ROWS_PER_PAGE
            # Salt with a row hash so that a skewed key can span several range partitions.
            df = df.repartitionByRange(
                self.key, F.xxhash64(*df.columns)
            ).sortWithinPartitions(self.key)
        path = self._commits.add(df, segment.name, **options)
        if self.key and self.in_ranges and not is_small(self._scan([path])):
            self._ranges(segment, path)

    def _joins_directly(self, stored: DataFrame, keys: DataFrame) -> bool:
        """Return whether the key set is large relative to the table, but within the broadcast limit per partition."""
        num_keys = keys.count()
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            estimate_input_bytes(stored) <= JOINED_BYTES_PER_KEY * num_keys
            and num_keys <= MAX_BROADCAST_KEYS * num_partitions
        )

    def _among(self, keys: DataFrame) -> str:
        """Build a pushdown predicate that matches at least ``keys``.

        Parquet skips pages for equality predicates, but not for a long ``IN`` list.
        """
        key_rows = (
            keys.select(F.col(self.key).cast("string"))
            .dropna()
            .distinct()
            .take(MAX_PUSHED_KEYS + 1)
        )
        if not 0 < len(key_rows) <= MAX_PUSHED_KEYS:
            return "true"
        values = [
            f"CAST({literal(text)} AS {self.schema[self.key].dataType.simpleString()})"
            for (text,) in key_rows
        ]
        return f"{self.key} IN ({', '.join(values)}) AND ({' OR '.join(f'{self.key} = {value}' for value in values)})"

    def _files_with(self, keys: DataFrame, parts: dict[_Segment, str]) -> list[str]:
        """Return the files whose min/max key range contains at least one of ``keys``."""
        ranges_df = union_with_label(
            {path: self._ranges(segment, path) for segment, path in parts.items()},
            "folder",
        )
        lookup_keys = keys.selectExpr(
            "0 AS line", f"{self.key} AS high", f"{self.key} AS wanted"
        ).distinct()
        matched_df = as_of_join(
            ranges_df.withColumn("line", F.lit(0)), lookup_keys, ["line"], "high"
        ).where("wanted >= low")
        return [
            f"{folder}/{file}"
            for folder, file in matched_df.select("folder", "file").collect()
        ]

    def _ranges(self, segment: _Segment, path: str) -> DataFrame:
        """Return the min and max key of each file in a segment. For small segments, these are written on first use."""
        by_file = self._scan([path]).groupBy(F.col("_metadata.file_name").alias("file"))
        ranges_df = by_file.agg(
            F.min(self.key).alias("low"), F.max(self.key).alias("high")
        )
        ranges_path = self._commits.paths().get(
            segment.ranges_name
        ) or self._commits.add(ranges_df, segment.ranges_name)
        return self.spark.read.schema(ranges_df.schema).parquet(ranges_path)

    def _parts(self) -> dict[_Segment, str]:
        matches = (
            (re.fullmatch(r"batches-(\d+)-(\d+)", name), path)
            for name, path in self._commits.paths().items()
        )
        return {
            _Segment(int(match[1]), int(match[2])): path
            for match, path in matches
            if match
        }

    def _live_parts(self, before: float = math.inf) -> dict[_Segment, str]:
        """Return the fewest segments, with paths, that cover each batch below ``before`` exactly once, newest first."""
        segments, live_segments = self._parts(), {}
        for segment in sorted(
            segments, key=lambda segment: (-segment.last, segment.first)
        ):
            if segment.last < before:
                live_segments[segment], before = segments[segment], segment.first
        return live_segments

    def _scan(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return local_frame(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
