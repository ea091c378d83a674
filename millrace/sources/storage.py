"""Read and write the Parquet tables in a directory, and materialize intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.functions.widening import conform_to_schema
from millrace.operators.frames import union_by_name
from millrace.session import new_checkpoint_dir
from millrace.sources import files
from millrace.sources.batches import batch_name, read_batches
from millrace.sources.commit_log import LOG_FOLDER, CommitLog
from millrace.sources.daily_table import DailyTable
from millrace.sources.evolving_table import EvolvingTable
from millrace.sources.files import COMPRESSION, StagingPath
from millrace.sources.replacement import (
    resolve_current_build,
    replace_folder,
    replace_subfolders,
)
from millrace.sources.serial_table import SerialTable

# Table classes backed by a commit log, keyed by the commit record field that points to their data.
_COMMIT_LOG_TABLE_TYPES = {
    "load": SerialTable,
    "generation": EvolvingTable,
    "days": DailyTable,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files. ``name`` may be a glob such as ``payment*``."""
    return read_path(spark, table_path(folder, name))


def read_path(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the Parquet tables matching a path or glob. For tables with a commit log, read only committed data."""
    log_paths = (
        []
        if files.is_file(spark, path)
        else files.glob_paths(spark, f"{path}/{LOG_FOLDER}")
    )
    tables_with_log = [log_path.rpartition("/")[0] for log_path in log_paths]
    if not tables_with_log:
        return spark.read.load(path, "parquet", schema)
    return union_by_name(
        (
            _read_from_commit_log(spark, table, schema)
            if table in tables_with_log
            else spark.read.load(table, "parquet", schema)
        )
        for table in files.glob_paths(spark, path)
    )


def read_committed(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read any Parquet table. For tables written in batches, read only committed batches."""
    if files.glob_paths(spark, f"{path}/{batch_name('*')}"):
        return read_batches(spark, path, schema)
    return read_path(spark, path, schema)


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: str | None = None,
    versioned: bool = False,
) -> DataFrame:
    """Overwrite ``<folder>/<name>.parquet`` and read it back, with any partition column last.

    A failed write leaves the table unchanged. See ``replace_folder`` for ``versioned``.
    """

    def write(path: str) -> None:
        df.write.parquet(path, partitionBy=partition_by, compression=COMPRESSION)

    output_path = replace_folder(
        df.sparkSession, table_path(folder, name), write, versioned
    )
    return df.sparkSession.read.schema(df.schema).parquet(output_path)


def replace_partitions(
    df: DataFrame, path: str, partition_by: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and read the full table back.

    Each task writes one file per partition value it holds, so ``df`` should be clustered by ``partition_by``.
    A failed write leaves the table unchanged.
    """
    writer = (
        df.sortWithinPartitions(partition_by, *sort_by)
        .write.partitionBy(partition_by)
        .option("compression", COMPRESSION)
    )
    replace_subfolders(df.sparkSession, path, writer.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def checkpoint_rows(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory so that it survives executor loss."""
    return _read_back(df, new_checkpoint_dir(df.sparkSession, label))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that materializes a DataFrame, optionally partitioned by a column. Files are deleted on exit."""
    staging = StagingPath(spark, new_checkpoint_dir(spark, "scratch"))
    counter = count()
    try:
        yield lambda df, partition_by=None: _read_back(
            df, f"{staging.path}/{next(counter)}", partition_by
        )
    finally:
        staging.discard()


def _read_from_commit_log(
    spark: SparkSession, path: str, schema: StructType | str | None
) -> DataFrame:
    record = CommitLog(spark, path).last()[1]
    for field, table_cls in _COMMIT_LOG_TABLE_TYPES.items():
        if field in record:
            df = table_cls(spark, path).read()
            return conform_to_schema(
                df,
                (
                    StructType.fromDDL(schema)
                    if isinstance(schema, str)
                    else schema or df.schema
                ),
            )
    return spark.read.load(resolve_current_build(spark, path), "parquet", schema)


def _read_back(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
