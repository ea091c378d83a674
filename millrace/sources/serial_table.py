"""A table with gapless serial ids that supports concurrent appends."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.frames import local_frame
from millrace.sources.commit_log import CommitLog, CommitConflictError
from millrace.sources.files import COMPRESSION, StagingPath

KEY = "id"
MAX_BROADCAST_LOADS = 1_000_000

_LOAD_COLUMN = "load__id"
_OFFSET_COLUMN = "load__offset"


class SerialTable:
    """An append-only table that numbers each load's rows from 1 and records the load's id offset at commit time.

    A load that races with another retries only its commit, without rewriting data. A failed or stalled load consumes
    no ids and does not block other writers. Each load's offset is added to its ids on read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = f"{path}/_loads"
        self._log = CommitLog(spark, path)

    @contextmanager
    def loading(self, df: DataFrame, parts: Mapping[str, int] | str) -> Iterator[None]:
        """Stage ``df``, whose ``id`` must be sequential from 1, and commit it if the ``with`` block succeeds.

        ``parts`` is the name of the load, or maps its consecutive parts to their row counts. The first commit creates
        the table, and empty loads are not committed. Raises ``CommitConflictError`` if the table has a different
        schema or already contains one of these parts.
        """
        staging = StagingPath(self._spark, f"{self._folder}/{_LOAD_COLUMN}=")
        with staging.being_written() as path:
            df.write.parquet(path, compression=COMPRESSION)
            if isinstance(parts, str):
                parts = {
                    parts: self._spark.read.schema(df.schema).parquet(path).count()
                }
            yield
        if not any(parts.values()):
            staging.discard()
        elif conflict_reason := self._commit(
            staging.token, df.schema.toNullable().jsonValue(), dict(parts)
        ):
            staging.discard()
            raise CommitConflictError(conflict_reason)

    def append(self, df: DataFrame, parts: Mapping[str, int] | str) -> None:
        """Write and commit a load in one step. See ``loading``."""
        with self.loading(df, parts):
            pass

    def schema(self) -> StructType | None:
        """Return the table schema, or ``None`` if no load has been committed."""
        version, record = self._log.last()
        return StructType.fromJson(record["schema"]) if version else None

    def parts(self) -> dict[str, range]:
        """Return the id range of each committed part, using only the commit log."""
        id_ranges, next_id = {}, 1
        for record in self._log.records():
            for name, row_count in record["parts"].items():
                id_ranges[name], next_id = (
                    range(next_id, next_id + row_count),
                    next_id + row_count,
                )
        return id_ranges

    def read(self) -> DataFrame:
        """Return the rows of all committed loads with their serial ids."""
        records = self._log.records()
        if not records:
            raise FileNotFoundError(f"no load has been committed to {self._log.table}")
        offsets = [
            (record["load"], record["last_id"] - sum(record["parts"].values()))
            for record in records
        ]
        schema = StructType.fromJson(records[0]["schema"]).add(_LOAD_COLUMN, "string")
        paths = (f"{self._folder}/{_LOAD_COLUMN}={load_id}" for load_id, _ in offsets)
        loads_df = (
            self._spark.read.schema(schema)
            .option("basePath", self._folder)
            .parquet(*paths)
        )
        offsets_df = local_frame(
            self._spark, offsets, f"{_LOAD_COLUMN} string, {_OFFSET_COLUMN} bigint"
        )
        if len(offsets) <= MAX_BROADCAST_LOADS:
            offsets_df = F.broadcast(offsets_df)
        renumbered_df = loads_df.join(offsets_df, _LOAD_COLUMN).withColumn(
            KEY, F.col(KEY) + F.col(_OFFSET_COLUMN)
        )
        return renumbered_df.drop(_LOAD_COLUMN, _OFFSET_COLUMN)

    def _commit(self, load_id: str, schema: dict, parts: dict[str, int]) -> str | None:
        """Commit a load, retrying after concurrent commits. Return ``None`` on success, or the conflict reason."""
        version, last_id = 0, 0
        while True:
            for record in self._log.records(after=version):
                if record["schema"] != schema:
                    return f"{self._log.table} was created with other columns"
                if duplicate_parts := parts.keys() & record["parts"].keys():
                    return f"{self._log.table} already holds {min(duplicate_parts)}"
                version, last_id = version + 1, record["last_id"]
            new_record = {
                "load": load_id,
                "schema": schema,
                "parts": parts,
                "last_id": last_id + sum(parts.values()),
            }
            if self._log.claim(version + 1, new_record):
                return None
