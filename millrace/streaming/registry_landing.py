"""Ingestion of Avro topics using the schema registry. Topics and columns are discovered automatically."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions import avro_values, jvm
from millrace.functions.avro_schemas import parse_schema, to_spark_type
from millrace.functions.widening import widened
from millrace.session import run_concurrently
from millrace.sources.evolving_table import EvolvingTable
from millrace.sources.files import list_names
from millrace.sources.registry import (
    VALUE_SUFFIX,
    RegisteredSchema,
    read_registry,
    with_registered_id,
)
from millrace.sources.storage import table_path
from millrace.streaming.runner import MAX_FILES_PER_BATCH, start

log = logging.getLogger(__name__)

DECODED, WAITING = "decoded", "unknown_schema"

_LANDING_SCHEMA = (
    "record_offset bigint, record_partition int, record_timestamp bigint, record_key string, "
    "status string, schema_id bigint, raw_value binary"
)


class RegistryLanding:
    """Writes one table per topic to ``folder``, widening ``record_value`` to cover every schema version used.

    Each message has a ``status``: ``decoded``, ``tombstone``, ``unframed``, ``corrupt`` or ``unknown_schema``.
    Undecoded messages retain their bytes in ``raw_value``. The registry is read on every batch; once a missing schema
    is registered, its pending messages are decoded in the same commit that widens the table. Each table stores its
    own copy of the schemas it has used.
    """

    def __init__(self, spark: SparkSession, registry: str, folder: str) -> None:
        jvm.install_adapter(spark, avro_values.ADAPTER)
        self._spark = spark
        self._registry = registry
        self._folder = folder
        existing_tables = (
            self._open(f"{folder}/{name}") for name in list_names(spark, folder)
        )
        self._tables = {
            table.details["topic"]: table for table in existing_tables if table.details
        }
        # Per topic, the registered schema IDs known to have no pending messages.
        self._searched: dict[str, set[int]] = defaultdict(set)

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Decode pending messages whose schemas are now registered, then start or resume ingesting binary messages."""
        self._learn(read_registry(self._spark, self._registry), {})
        return start(
            self._spark,
            messages.writeStream.foreachBatch(self._apply),
            self._folder,
            interval,
        )

    def read(self) -> dict[str, DataFrame]:
        """Return each topic's messages in its fully widened schema."""
        return {topic: table.read() for topic, table in sorted(self._tables.items())}

    def stream(self, topic: str) -> DataFrame | None:
        """Stream a topic's landed messages, or return None if it has no value schema yet.

        Pending messages are emitted once they are decoded.
        """
        table = self._open(table_path(self._folder, _escape_topic_name(topic)))
        if (
            not table.details
            or "record_value" not in StructType.fromJson(table.details["columns"]).names
        ):
            return None
        return table.stream(MAX_FILES_PER_BATCH)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        schemas = read_registry(self._spark, self._registry)
        messages = (
            with_registered_id(batch, schemas)
            .withColumnRenamed("record_value", "raw_value")
            .persist()
        )

        def write_topic(topic: str) -> None:
            table = self._tables[topic]
            table.append(
                _decode(messages.where(F.col("topic") == topic), table.details),
                batch_id,
            )

        try:
            schema_ids_by_topic = dict(
                messages.groupBy("topic").agg(F.collect_set("registered_id")).collect()
            )
            self._learn(schemas, schema_ids_by_topic)
            run_concurrently(self._spark, write_topic, schema_ids_by_topic)
        finally:
            messages.unpersist()

    def _learn(
        self,
        schemas: list[RegisteredSchema],
        schema_ids_by_topic: Mapping[str, list[int]],
    ) -> None:
        """Create or widen each topic's table for the schema versions used by incoming or pending messages."""
        by_subject = defaultdict(dict)
        for schema in schemas:
            by_subject[schema.subject][schema.schema_id] = schema.text

        def sync_topic_schemas(topic: str) -> None:
            table = self._tables.get(topic) or self._open(
                table_path(self._folder, _escape_topic_name(topic))
            )
            registered = by_subject[topic + VALUE_SUFFIX]
            known_schemas = dict(table.details.get("schemas", ()))
            required_ids = set(schema_ids_by_topic.get(topic, ()))
            if table.details and (
                unchecked_ids := registered.keys()
                - known_schemas.keys()
                - self._searched[topic]
            ):
                pending_ids = (
                    table.read()
                    .where(_build_waiting_filter(unchecked_ids))
                    .select("schema_id")
                    .distinct()
                )
                required_ids.update(schema_id for (schema_id,) in pending_ids.collect())
            new_schemas = {
                key: text
                for key, text in registered.items()
                if key in required_ids and key not in known_schemas
            }
            if new_schemas or not table.details:
                log.info(
                    "%s: landing with the schemas %s",
                    topic,
                    [*known_schemas, *new_schemas],
                )
                self._widen(table, topic, known_schemas, new_schemas)
            self._tables[topic], self._searched[topic] = table, set(registered)

        run_concurrently(
            self._spark, sync_topic_schemas, {*self._tables, *schema_ids_by_topic}
        )

    def _widen(
        self,
        table: EvolvingTable,
        topic: str,
        known_schemas: dict[int, str],
        new_schemas: dict[int, str],
    ) -> None:
        valid_schemas = filter(
            None, (parse_schema(self._spark, text) for text in new_schemas.values())
        )
        current_schema = (
            StructType.fromJson(table.details["columns"])
            if table.details
            else StructType.fromDDL(_LANDING_SCHEMA)
        )
        merged_schema = reduce(
            widened,
            (
                StructType().add("record_value", to_spark_type(avro))
                for avro in valid_schemas
            ),
            current_schema,
        )
        details = {
            "topic": topic,
            "schemas": list((known_schemas | new_schemas).items()),
            "columns": merged_schema.jsonValue(),
        }
        table.evolve(
            merged_schema,
            details,
            _build_waiting_filter(set(new_schemas)),
            lambda df: _decode(df, details),
        )

    def _open(self, path: str) -> EvolvingTable:
        pending_filter = f"status = '{WAITING}'"
        return EvolvingTable(
            self._spark,
            path,
            partition_by="status",
            compression="none",
            provisional=pending_filter,
        )


def _decode(messages: DataFrame, details: dict) -> DataFrame:
    """Decode each ``raw_value`` using its ``schema_id``, adding ``status`` and a typed ``record_value``."""
    avro_schemas = dict(details["schemas"])
    table_schema = StructType.fromJson(details["columns"])
    decoded = F.lit(None).cast("struct<datum string>")
    if "record_value" in table_schema.names:
        decoded = avro_values.decoded(
            messages.sparkSession,
            F.col("raw_value"),
            avro_schemas,
            table_schema["record_value"].dataType,
        )
    status = (
        F.when(F.isnull("raw_value"), "tombstone")
        .when(F.isnull("schema_id"), "unframed")
        .when(~F.col("schema_id").isin(*avro_schemas), WAITING)
        .when(F.isnull("found"), "corrupt")
        .otherwise(DECODED)
    )
    undecoded_bytes = F.when(F.isnull("found"), F.col("raw_value"))
    return messages.withColumn("found", decoded).withColumns(
        {
            "status": status,
            "record_value": F.col("found.datum"),
            "raw_value": undecoded_bytes,
        }
    )


def _build_waiting_filter(schema_ids: set[int]) -> str:
    ids_sql = ", ".join(map(str, sorted(schema_ids)))
    return (
        f"status = '{WAITING}' AND schema_id IN ({ids_sql})" if schema_ids else "false"
    )


def _escape_topic_name(topic: str) -> str:
    """Escape a topic name for use in a path.

    Bytes that a broker would reject, or that would make Spark treat the path as hidden, become ``~`` followed by two
    hex digits.
    """
    return re.sub(
        rb"\A[._]|[^\w.-]", lambda match: b"~%02x" % ord(match[0]), topic.encode()
    ).decode()
