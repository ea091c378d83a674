"""Kafka source for change data capture (CDC) topics."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

MAX_RECORDS_PER_BATCH = 500_000_000


def build_topic_pattern(
    prefix: str, schemas: Sequence[str] = (), tables: Sequence[str] = ()
) -> str:
    """Build a regex for ``<prefix>.<schema>.<table>`` topics. An empty include list matches any name."""
    segments = (
        "|".join(map(re.escape, names)) or r"[^.]+"
        for names in ([prefix], schemas, tables)
    )
    return r"\.".join(f"(?:{segment})" for segment in segments)


def read_topics(
    spark: SparkSession, servers: str, pattern: str, **options: str
) -> DataFrame:
    """Stream matching topics from the earliest offsets, with binary values. Requires Spark's Kafka connector."""
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribePattern": pattern,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": MAX_RECORDS_PER_BATCH,
    }
    return rename_kafka_columns(
        spark.readStream.format("kafka").options(**{**defaults, **options}).load()
    )


def rename_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to match the ``topic_messages`` schema."""
    return df.selectExpr(
        "offset AS record_offset",
        "partition AS record_partition",
        "topic",
        "unix_millis(timestamp) AS record_timestamp",
        "string(key) AS record_key",
        "value AS record_value",
    )
