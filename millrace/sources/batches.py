"""Atomic batch writes to a directory, including on object stores."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources import files
from millrace.sources.files import COMPRESSION, StagingPath

# Normalized headers never contain a double underscore, so this cannot collide with a source column.
BATCH_COLUMN = "batch__id"
_COMMIT_MARKER = ".committed"
_IN_PROGRESS_MARKER = ".unfinished-"
_RETRY_SUFFIX = "-again"


def batch_name(batch_id: int | str) -> str:
    """Return a batch's directory name, in Hive partition style so that any Parquet reader can open the table."""
    return f"{BATCH_COLUMN}={batch_id}"


def publish(
    rows: DataFrame,
    folder: str,
    name: str | None = None,
    partition_by: str | None = None,
    **options: str | int,
) -> str:
    """Atomically write ``rows`` to ``folder`` as one batch and return the batch's path.

    The batch is written to a hidden staging directory and then renamed. Object stores rename file by file, so an
    in-progress marker makes ``list_committed_batch_paths`` skip the batch. The marker remains if the writer crashes.
    ``name`` defaults to a unique name that sorts by time. An existing batch is never overwritten.
    """
    spark = rows.sparkSession
    staging = StagingPath(spark, f"{folder}/_staging-")
    name = (
        _resolve_attempt_name(spark, folder, name)
        if name
        else batch_name(f"{time.time_ns()}-{staging.token}")
    )
    path = f"{folder}/{name}"
    marker = f"{folder}/{_IN_PROGRESS_MARKER}{name}"
    with staging.being_written() as staging_dir:
        write_options = {"format": "parquet", "compression": COMPRESSION, **options}
        rows.write.save(staging_dir, partitionBy=partition_by, **write_options)
        if files.exists(spark, path):
            raise FileExistsError(path)
        files.write_text(spark, marker, "")
        files.move(spark, staging_dir, path)
        fs, marker_path = files.locate(spark, marker)
        if not fs.delete(marker_path, False):
            raise OSError(f"could not commit {path}")
    return path


def is_published(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether ``publish`` has committed a batch under this name."""
    return files.exists(spark, f"{folder}/{_resolve_attempt_name(spark, folder, name)}")


def list_committed_batch_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of committed batches in ``folder`` that follow the ``batch_name`` convention."""
    batch_names = _glob_names(spark, f"{folder}/{batch_name('*')}")
    # List markers second to avoid a race: each is created before its batch's first file and deleted after the last.
    markers = set(_glob_names(spark, f"{folder}/{_IN_PROGRESS_MARKER}*"))
    return [
        f"{folder}/{name}"
        for name in batch_names
        if _IN_PROGRESS_MARKER + name not in markers
    ]


def read_batches(
    spark: SparkSession,
    folder: str,
    schema: StructType | str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Read every batch that ``publish`` has committed to ``folder``, without the batch column."""
    return spark.read.load(
        list_committed_batch_paths(spark, folder),
        format,
        schema,
        recursiveFileLookup=True,
    )


def _glob_names(spark: SparkSession, pattern: str) -> list[str]:
    return [path.rpartition("/")[2] for path in files.glob_paths(spark, pattern)]


def _resolve_attempt_name(spark: SparkSession, folder: str, name: str) -> str:
    """Append retry suffixes to ``name`` until it has no in-progress marker from an incomplete write."""
    while files.exists(spark, f"{folder}/{_IN_PROGRESS_MARKER}{name}"):
        name += _RETRY_SUFFIX
    return name


class CommitStore:
    """A directory of named datasets, each committed atomically, including on object stores.

    Each dataset is written to its own subdirectory and becomes visible once an empty commit marker exists next to it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.folder = folder
        self._made = set()

    def add(self, rows: DataFrame, name: str, **options: str | int) -> str:
        """Commit ``rows`` under a new name and return the output path."""
        with StagingPath(self._spark, f"{self.folder}/{name}.").being_written() as path:
            rows.write.options(**options).parquet(path, compression=COMPRESSION)
        files.write_text(self._spark, path + _COMMIT_MARKER, "")
        self._made.add(path)
        return path

    def paths(self) -> dict[str, str]:
        """Return the path of each committed dataset, keyed by name."""
        markers = (
            name
            for name in files.list_names(self._spark, self.folder)
            if name.endswith(_COMMIT_MARKER)
        )
        return {
            marker.partition(".")[
                0
            ]: f"{self.folder}/{marker.removesuffix(_COMMIT_MARKER)}"
            for marker in markers
        }

    def discard_own(self, paths: Sequence[str]) -> None:
        """Delete the ``paths`` committed by this instance. Output from earlier runs is never deleted."""
        for path in self._made.intersection(paths):
            for target in (path + _COMMIT_MARKER, path):
                fs, hadoop_path = files.locate(self._spark, target)
                fs.delete(hadoop_path, True)
            self._made.remove(path)
