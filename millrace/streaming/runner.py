"""Helpers to start and await streaming queries and to read stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from millrace.functions.sql_text import whole
from millrace.functions.widening import conform_to_schema
from millrace.operators.frames import is_underpartitioned
from millrace.session import is_local, session_settings
from millrace.sources import broker
from millrace.sources.batches import publish
from millrace.sources.commit_log import LOG_FOLDER, CommitLog
from millrace.sources.evolving_table import EvolvingTable
from millrace.sources.files import exists, is_file
from millrace.sources.storage import read_path
from millrace.sources.tables import TOPIC_MESSAGES, Table

# Takes a topic regex and returns a stream of messages from the matching topics.
Subscribe = Callable[[str], DataFrame]

BROKER_SCHEME = "kafka://"
MAX_FILES_PER_BATCH = 10_000
MIN_CHUNK_ROWS = 25_000
POLL_SECONDS = 5

# State never expires, so it must be stored on disk and checkpointed incrementally.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint inside the output ``folder``, so that the two stay together.

    With a trigger ``interval`` such as "1 minute" it runs until stopped; otherwise it processes the available data
    and terminates.
    """
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    settings = dict(STATE_STORE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 is meant for a cluster.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with session_settings(spark, settings):
        return writer.option("checkpointLocation", f"{folder}/_checkpoint").start()


def await_all(
    *queries: StreamingQuery,
    on_batch: Callable[[StreamingQueryProgress], None] | None = None,
) -> None:
    """Await all queries, passing each completed batch's progress to ``on_batch``. If one fails, all are stopped."""
    last_batch_ids = dict.fromkeys(queries, -1)
    try:
        while last_batch_ids:
            for query in list(last_batch_ids):
                terminated = query.awaitTermination(POLL_SECONDS)
                for progress in query.recentProgress if on_batch else ():
                    if (
                        progress.numInputRows
                        and progress.batchId > last_batch_ids[query]
                    ):
                        last_batch_ids[query] = progress.batchId
                        on_batch(progress)
                if terminated:
                    del last_batch_ids[query]
    finally:
        for query in last_batch_ids:
            query.stop()


def topic_source(
    spark: SparkSession, location: str, table: Table = TOPIC_MESSAGES
) -> Subscribe:
    """Return a subscribe function for ``kafka://<servers>`` or a folder's message ``table``, in that table's schema."""

    def subscribe(pattern: str) -> DataFrame:
        if not location.startswith(BROKER_SCHEME):
            return stream_table(spark, location, table).where(
                F.col("topic").rlike(whole(pattern))
            )
        records = broker.read_topics(
            spark, location.removeprefix(BROKER_SCHEME), pattern
        )
        text_records = records.withColumn(
            "record_value", F.expr("make_valid_utf8(string(record_value))")
        )
        return text_records if table is TOPIC_MESSAGES else records

    return subscribe


def replay_topic_source(
    spark: SparkSession, location: str, num_batches: int, work_dir: str
) -> Subscribe:
    """Like ``topic_source``, but replay a folder's messages in multiple batches using ``replay_table``."""
    if location.startswith(BROKER_SCHEME):
        return topic_source(spark, location)
    messages = replay_table(spark, location, TOPIC_MESSAGES, num_batches, work_dir)
    return lambda pattern: messages.where(F.col("topic").rlike(whole(pattern)))


def stream_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Stream a stored table in place, picking up new files. Small tables are repartitioned across all cores."""
    stream = _read_file_stream(
        spark, table.path(spark, folder), table.schema, MAX_FILES_PER_BATCH
    )
    if is_underpartitioned(table.read(spark, folder)):
        return stream.repartition(spark.sparkContext.defaultParallelism)
    return stream


def replay_table(
    spark: SparkSession, folder: str, table: Table, num_batches: int, work_dir: str
) -> DataFrame:
    """Stream a stored table in roughly ``num_batches`` micro-batches, e.g. for a backfill.

    A folder of files is read in place. A batch reads at least one whole file, so a single-file table is first split
    into chunks under ``work_dir``, which are reused on restart.
    """
    path = table.path(spark, folder)
    if num_batches > 1 and is_file(spark, path):
        path = f"{work_dir}/pieces/{table.name}"
        if not exists(spark, path):
            df = table.read(spark, folder)
            publish(
                df,
                f"{work_dir}/pieces",
                table.name,
                maxRecordsPerFile=_compute_rows_per_chunk(df, num_batches),
            )
    num_files = len(read_path(spark, path, table.schema).inputFiles())
    return _read_file_stream(
        spark,
        path,
        table.schema,
        min(max(num_files // num_batches, 1), MAX_FILES_PER_BATCH),
    )


def _compute_rows_per_chunk(df: DataFrame, num_batches: int) -> int:
    """Return the number of rows per chunk that gives a sufficiently large batch one chunk per core."""
    rows_per_batch = df.count() / num_batches
    chunks_per_batch = min(
        max(rows_per_batch // MIN_CHUNK_ROWS, 1),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return math.ceil(rows_per_batch / chunks_per_batch)


def _read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    if is_file(spark, path):
        # The file source rejects a single-file path, but accepts a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    elif exists(spark, f"{path}/{LOG_FOLDER}"):
        if "generation" not in CommitLog(spark, path).last()[1]:
            raise ValueError(
                f"{path} has a commit log, which a stream of files cannot follow"
            )
        return conform_to_schema(
            EvolvingTable(spark, path).stream(files_per_batch),
            StructType.fromDDL(schema),
        )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
