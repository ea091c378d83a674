"""Stored tables that a stream keeps current."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.sources.batches import batch_name, is_published, publish, read_batches
from millrace.sources.merge_table import MergeTable
from millrace.streaming.runner import await_all, start


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Each distinct row of a stream once, in the batch in which it first comes. Feed it to a ``LiveTable``.

    ``dropDuplicates`` would send all copies of a row to one task; an aggregation merges them before the shuffle.
    A row is new if all its sightings bear the same batch time. The state is never expired.
    """
    sightings = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        sightings.agg(F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


@dataclass(frozen=True)
class LiveTable:
    """Ties a stream to the stored table that its batches update.

    ``apply`` commits a numbered batch, and ``has`` tells whether that has happened. Together with the progress
    saved in ``folder``, this makes every row count exactly once, across restarts and lost executors.
    """

    stream: DataFrame
    folder: str
    apply: Callable[[DataFrame, int], None]
    has: Callable[[int], bool]
    read: Callable[[], DataFrame]

    @classmethod
    def merging(
        cls,
        stream: DataFrame,
        folder: str,
        combine: Callable[[DataFrame], DataFrame],
        present: Callable[[DataFrame], DataFrame],
        key: str | None = None,
    ) -> LiveTable:
        """Merge each batch into a ``MergeTable``; ``present`` turns its stored rows into what readers see."""
        table = MergeTable(
            stream.sparkSession,
            folder,
            stream.schema,
            combine,
            key=key,
            in_ranges=False,
            expire=True,
        )
        return cls(
            stream, folder, table.merge, table.has, lambda: present(table.read())
        )

    @classmethod
    def appending(cls, stream: DataFrame, folder: str) -> LiveTable:
        """Add each batch to ``folder`` as a subfolder of Parquet files."""
        return cls(
            stream,
            folder,
            apply=lambda batch, batch_id: publish(batch, folder, batch_name(batch_id)),
            has=lambda batch_id: is_published(
                stream.sparkSession, folder, batch_name(batch_id)
            ),
            read=lambda: read_batches(stream.sparkSession, folder, stream.schema),
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the updates."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self._apply_once
        )
        return start(self.stream.sparkSession, writer, self.folder, interval)

    def catch_up(self, interval: str | None = None) -> DataFrame:
        """Apply all that has arrived or, with an ``interval``, all that arrives until stopped; return the table."""
        await_all(self.start(interval))
        return self.read()

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        if self.has(batch_id):
            # A batch that is run again must still be computed, for its state to be saved.
            batch.write.format("noop").mode("append").save()
        else:
            self.apply(batch, batch_id)
