"""Ingestion of CDC topics into typed Parquet change logs."""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from millrace.functions.json_values import with_typed_object
from millrace.sources.storage import table_path
from millrace.sources.tables import Table, change_log_schema, envelope_fields
from millrace.streaming.runner import Subscribe, await_all, start

log = logging.getLogger(__name__)

LOG_COLUMNS = (
    "record_offset",
    "record_partition",
    "record_timestamp",
    "record_key",
    "record_value",
)


def parse_envelopes(messages: DataFrame, row_schema: str) -> DataFrame:
    """Parse the JSON in ``record_value`` into a typed envelope for ``row_schema``, in batch or streaming mode.

    Values that are not a single JSON object become null. Unknown fields are dropped, and fields of the wrong type
    become null.
    """
    schema = StructType.fromDDL(envelope_fields(row_schema))
    return with_typed_object(
        messages, "record_value", schema, "record_value", variant="_sent"
    ).drop("_sent")


def land_topics(
    subscribe: Subscribe,
    topic_schemas: Mapping[str, str],
    folder: str,
    interval: str | None = None,
) -> Counter[str]:
    """Append every message of each topic to ``<folder>/<topic>.parquet``, exactly once across restarts.

    ``topic_schemas`` maps each topic to its row schema. Replayed, late and malformed messages are all written;
    malformed ones get a null envelope. Returns the number of malformed values per topic once the queries terminate.
    """
    malformed_counts = Counter()

    def record_metrics(progress: StreamingQueryProgress) -> None:
        for topic, metrics in progress.observedMetrics.items():
            malformed_counts[topic] += metrics.unreadable
            level = logging.WARNING if metrics.unreadable else logging.INFO
            log.log(
                level,
                "%s: landed %d messages, %d unreadable",
                topic,
                metrics.landed,
                metrics.unreadable,
            )

    queries = []
    for topic, row_schema in topic_schemas.items():
        messages = subscribe(re.escape(topic)).withColumn(
            "_had_value", F.isnotnull("record_value")
        )
        records = parse_envelopes(messages, row_schema).observe(
            topic,
            F.expr("count(*) AS landed"),
            F.expr("count_if(_had_value AND record_value IS NULL) AS unreadable"),
        )
        path = table_path(folder, topic)
        writer = (
            records.select(*LOG_COLUMNS)
            .writeStream.format("parquet")
            .options(path=path, compression="none")
        )
        queries.append(start(messages.sparkSession, writer, path, interval))
    await_all(*queries, on_batch=record_metrics)
    return malformed_counts


def read_landed(
    spark: SparkSession, folder: str, topic: str, row_schema: str
) -> DataFrame:
    """Read a landed topic, ignoring uncommitted files from interrupted batches."""
    return Table(topic, change_log_schema(row_schema)).read(spark, folder)
