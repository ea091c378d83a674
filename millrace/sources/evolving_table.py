"""A table of streaming micro-batches that supports schema evolution and row reprocessing."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.widening import can_scan_as, conform_to_schema
from millrace.operators.frames import local_frame, union_by_name
from millrace.sources.batches import (
    BATCH_COLUMN,
    batch_name,
    list_committed_batch_paths,
    is_published,
    publish,
)
from millrace.sources.commit_log import CommitLog, CommitConflictError
from millrace.sources.files import COMPRESSION, StagingPath

ARRIVAL_BATCH_COLUMN = "arrived_in"

_BATCH_ID_PATTERN = re.compile(rf"{BATCH_COLUMN}=(\d+)[^/]*$")
# Error reports also include this template in the query plan, but only the raised error has the version filled in.
_SCHEMA_CHANGE_MESSAGE = (
    "schema change %s is newer than this stream, which must be started again"
)


class EvolvingTable:
    """A table whose batches are grouped into generations, each with its own schema. Reads use the latest schema.

    A generation may start by reprocessing earlier rows, such as messages that previously failed to parse. A single
    commit exposes the new rows and hides the old ones, so each row appears exactly once and no file is rewritten.
    Every row keeps its original batch id in ``arrived_in``. Writers use the SQL predicate ``provisional`` to
    identify rows awaiting reprocessing, which streaming reads exclude.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        compression: str = COMPRESSION,
        provisional: str = "false",
    ) -> None:
        self._spark = spark
        self._path = path
        self._log = CommitLog(spark, path)
        self._layout = {"partition_by": partition_by, "compression": compression}
        self._for_streams = {"partition_by": partition_by, "provisional": provisional}
        self._generations = self._log.records()

    @property
    def details(self) -> dict:
        """Writer-supplied metadata for the latest generation, or an empty dict if the table does not exist yet."""
        return self._generations[-1]["details"] if self._generations else {}

    def evolve(
        self,
        schema: StructType,
        details: dict,
        stale_sql: str,
        reprocess: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Start a generation, replacing rows that match the predicate ``stale_sql`` with the output of ``reprocess``.

        Batches appended concurrently are left unchanged. Raises ``CommitConflictError`` if another writer has started
        a generation since this instance was created.
        """
        version = len(self._generations) + 1
        staging = StagingPath(self._spark, f"{self._path}/_generations/{version}-")
        stale_sql = f"({stale_sql}) AND {ARRIVAL_BATCH_COLUMN} <= {self.last_batch()}"
        table_schema = StructType(
            [
                *schema.toNullable(),
                *StructType.fromDDL(f"{ARRIVAL_BATCH_COLUMN} bigint"),
            ]
        )
        if self._generations:
            with staging.being_written() as path:
                publish(
                    conform_to_schema(
                        reprocess(self.read().where(stale_sql)), table_schema
                    ),
                    path,
                    batch_name("redone"),
                    **self._layout,
                )
        record = {
            "generation": f"{version}-{staging.token}",
            "schema": table_schema.jsonValue(),
            "stale": stale_sql,
        }
        record |= {"details": details, **self._for_streams}
        if not self._log.claim(version, record):
            staging.discard()
            raise CommitConflictError(
                f"{self._path} has meanwhile been changed by another writer"
            )
        self._generations.append(record)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Atomically append a batch using the latest schema. Does nothing if ``batch_id`` is already committed."""
        name = batch_name(batch_id)
        if not any(
            is_published(self._spark, self._folder(generation), name)
            for generation in self._generations
        ):
            batch_df = conform_to_schema(
                df.withColumn(ARRIVAL_BATCH_COLUMN, F.lit(batch_id)),
                _schema(self._generations[-1]),
            )
            publish(batch_df, self._folder(self._generations[-1]), name, **self._layout)

    def last_batch(self) -> int:
        """Return the highest committed batch id, or -1 if there is none."""
        paths = (
            path
            for generation in self._generations
            for path in self._batches(generation)
        )
        return max(
            (int(match[1]) for match in map(_BATCH_ID_PATTERN.search, paths) if match),
            default=-1,
        )

    def read(self) -> DataFrame:
        """Read the current version of every row using the latest schema."""
        if not self._generations:
            raise FileNotFoundError(f"{self._path} has not been created")
        latest_schema = _schema(self._generations[-1])
        dfs = [local_frame(self._spark, [], latest_schema)]
        for version, generation in enumerate(self._generations, start=1):
            if paths := self._batches(generation):
                reader = self._spark.read.schema(_schema(generation)).option(
                    "basePath", self._folder(generation)
                )
                stale_sql = " OR ".join(
                    [
                        "false",
                        *(later["stale"] for later in self._generations[version:]),
                    ]
                )
                dfs.append(
                    conform_to_schema(
                        reader.parquet(*paths).where(f"({stale_sql}) IS NOT TRUE"),
                        latest_schema,
                    )
                )
        return union_by_name(dfs)

    def stream(self, max_files_per_trigger: int) -> DataFrame:
        """Stream non-provisional rows using the latest schema. Reprocessed rows are emitted as new rows.

        The stream fails before consuming rows from a newer generation, to avoid dropping their new fields; see
        ``is_schema_change``. On restart it resumes from that point, skipping uncommitted output from crashed writers.
        Duplicates are possible only on object stores, if a writer crashed while publishing a batch.
        """
        if not self._generations:
            raise FileNotFoundError(f"{self._path} has not been created")
        schema = _schema(self._generations[-1])
        config = self._for_streams | self._generations[-1]
        if not all(
            can_scan_as(_schema(generation), schema) for generation in self._generations
        ):
            raise ValueError(
                f"a column of {self._path} has changed to a type that only a batch read converts it to"
            )
        reader = self._spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        df = reader.parquet(
            f"{self._folder({'generation': '*'})}/{batch_name('*')}",
            recursiveFileLookup=True,
        )

        file_path = F.col("_metadata.file_path")
        generation_dir = F.regexp_extract(file_path, ".*/_generations/([^/]+)/", 1)
        version = F.regexp_extract(generation_dir, r"^(\d+)-", 1).try_cast("int")
        version_check = F.when(
            version > len(self._generations),
            F.raise_error(F.format_string(_SCHEMA_CHANGE_MESSAGE, version)),
        )
        df = df.where(
            version_check.otherwise(
                generation_dir.isin([gen["generation"] for gen in self._generations])
            )
        )
        if column := config["partition_by"]:
            df = df.withColumn(
                column,
                F.regexp_extract(file_path, "=([^/=]*)/[^/]*$", 1).cast(
                    schema[column].dataType
                ),
            )
        return df.where(f"({config['provisional']}) IS NOT TRUE")

    def _folder(self, generation: dict) -> str:
        return f"{self._path}/_generations/{generation['generation']}"

    def _batches(self, generation: dict) -> list[str]:
        return list_committed_batch_paths(self._spark, self._folder(generation))


def is_schema_change(error: Exception) -> bool:
    """Return whether a streaming query failed only because a source table started a new generation."""
    return re.search(_SCHEMA_CHANGE_MESSAGE % r"\d+", str(error)) is not None


def _schema(generation: dict) -> StructType:
    return StructType.fromJson(generation["schema"])
