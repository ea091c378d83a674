"""A date-partitioned table that supports atomically overwriting or deleting any set of partitions."""

from __future__ import annotations

from collections import deque
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.frames import local_frame
from millrace.sources.commit_log import CommitLog, CommitConflictError
from millrace.sources.files import COMPRESSION, StagingPath, list_names

# Replaced partitions are retained for this many more commits so that in-flight reads can finish.
GRACE_COMMITS = 8

_PARTITION_COLUMN = "day__number"


def collect_epoch_days(df: DataFrame) -> set[int]:
    """Collect the distinct ``day`` values as epoch days. Dates have low cardinality, so the result stays small."""
    return {
        epoch_day
        for (epoch_day,) in df.select(F.unix_date("day")).dropna().distinct().collect()
    }


def build_day_filter(days: Collection[int]) -> Column:
    """Build a predicate matching rows whose ``day`` is one of the given epoch days."""
    return F.expr(
        f"unix_date(day) IN ({', '.join(map(str, sorted(days)))})" if days else "false"
    )


class DailyTable:
    """A table partitioned by ``day``. Each commit records the active directory of every partition.

    A commit reads and writes only the partitions it targets, and is atomic even on object stores. It can also record
    the writer's input progress, which keeps the data and the progress consistent.
    Replaced partitions written by this instance are deleted after a grace period; those from earlier runs are kept.
    """

    def __init__(self, spark: SparkSession, path: str, format: str = "parquet") -> None:
        self._spark = spark
        self._folder = f"{path}/_days"
        self._format = format
        self._log = CommitLog(spark, path)
        self._own: dict[str, StagingPath] = {}
        self._replaced: deque[list[tuple[StagingPath, str]]] = deque()

    def progress(self) -> dict:
        """Return the writer progress recorded in the latest commit, or an empty dict if there is none."""
        return self._log.last()[1].get("progress") or {}

    def replace_days(
        self, df: DataFrame, days: Collection[int], progress: dict | None = None
    ) -> None:
        """Overwrite ``days`` with their rows in ``df``, dropping days with none. ``df`` should be clustered by day."""
        version, last_commit = self._log.last()
        staging = StagingPath(self._spark, f"{self._folder}/")
        target_names = set(map(_partition_dir_name, days))
        with staging.being_written() as path:
            output_df = df.where(build_day_filter(days)).withColumn(
                _PARTITION_COLUMN, F.unix_date("day")
            )
            compression = COMPRESSION if self._format == "parquet" else "none"
            output_df.write.save(
                path,
                self._format,
                partitionBy=_PARTITION_COLUMN,
                compression=compression,
            )
            written_names = list_names(self._spark, path)
        partitions = {
            name: token
            for name, token in last_commit.get("days", {}).items()
            if name not in target_names
        }
        partitions |= dict.fromkeys(written_names, staging.token)
        record = {
            "days": partitions,
            "progress": progress,
            "format": self._format,
            "schema": df.schema.jsonValue(),
        }
        if not self._log.claim(version + 1, record):
            staging.discard()
            raise CommitConflictError(
                f"{self._log.table} has meanwhile been changed by another writer"
            )
        self._replaced.append(
            [(self._own.pop(name), name) for name in target_names & self._own.keys()]
        )
        self._own |= dict.fromkeys(written_names, staging)
        for expired_staging, name in (
            self._replaced.popleft() if len(self._replaced) > GRACE_COMMITS else ()
        ):
            expired_staging.discard(name)

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read all partitions, or only those for ``days`` without listing the others."""
        version, last_commit = self._log.last()
        if not version:
            raise FileNotFoundError(f"nothing has been committed to {self._log.table}")
        partitions = last_commit["days"]
        schema = StructType.fromJson(last_commit["schema"]).toNullable()
        names = (
            partitions.keys()
            if days is None
            else partitions.keys() & map(_partition_dir_name, days)
        )
        paths = [f"{self._folder}/{partitions[name]}/{name}" for name in sorted(names)]
        if not paths:
            return local_frame(self._spark, [], schema)
        return self._spark.read.load(
            paths, last_commit["format"], schema, recursiveFileLookup=True
        )


def _partition_dir_name(day: int) -> str:
    return f"{_PARTITION_COLUMN}={day}"
