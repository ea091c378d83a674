"""Validate the JSON messages of CDC topics against their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from millrace.functions.cells import VARCHAR_LENGTH
from millrace.functions.json_values import (
    to_json_type,
    is_missing_or_null,
    json_type,
    with_typed_object,
)
from millrace.functions.sql_text import literal, quote
from millrace.operators.changelog import DELETE, OPERATIONS, count_records
from millrace.operators.frames import repartition_if_small
from millrace.sources.files import COMPRESSION
from millrace.sources.storage import table_path
from millrace.sources.tables import Table, change_log_schema, envelope_fields
from millrace.streaming.landing import LOG_COLUMNS
from millrace.streaming.runner import Subscribe, await_all, start

VALIDATED = "validated"
DEAD_LETTER = "dead_letter"


@dataclass(frozen=True)
class Contract:
    """A topic's data contract: fields must match their types in the ``row`` schema and are required unless ``optional``.

    Strings are limited to ``max_length`` characters. Extra fields are allowed.
    """

    row: str
    optional: Sequence[str] = ()
    max_length: int | None = VARCHAR_LENGTH

    def __post_init__(self) -> None:
        object.__setattr__(self, "optional", tuple(sorted(self.optional)))


def validate(
    messages: DataFrame, row_ddl: str, max_length: int = VARCHAR_LENGTH
) -> DataFrame:
    """Validate each message and assign its ``route``. Every field of ``row_ddl`` is required; extra fields are allowed.

    A validated message has its typed envelope in ``record_value``. A dead letter instead has its
    ``original_text`` and, in ``reason``, the first rule that it violated.
    """
    is_valid = F.isnull("_reason")
    routed_df = with_validation_result(
        messages, "record_value", Contract(row_ddl, max_length=max_length)
    ).withColumns(
        {
            "record_value": F.when(is_valid, F.col("_envelope")),
            "original_text": F.when(~is_valid, F.col("record_value")),
            "reason": F.col("_reason"),
            "route": F.when(is_valid, VALIDATED).otherwise(DEAD_LETTER),
        }
    )
    return routed_df.select(*LOG_COLUMNS, "original_text", "reason", "route")


def with_validation_result(
    df: DataFrame, json_column: str, contract: Contract
) -> DataFrame:
    """Parse ``json_column`` into ``_envelope`` and add the first violated rule, if any, as ``_reason``."""
    envelope_schema = StructType.fromDDL(envelope_fields(contract.row))
    parsed_df = with_typed_object(
        df, json_column, envelope_schema, "_envelope", variant="_sent"
    )
    return parsed_df.withColumn(
        "_reason", _first_violation(json_column, contract)
    ).drop("_sent")


def _first_violation(json_column: str, contract: Contract) -> Column:
    def select_by_op(before_expr: str, after_expr: str) -> str:
        return f"IF(_envelope.op = '{DELETE}', {before_expr}, {after_expr})"

    schema = StructType.fromDDL(contract.row)
    image = select_by_op("_envelope.before", "_envelope.after")
    required = [name for name in schema.names if name not in contract.optional]
    length_limited = [
        field.name
        for field in schema
        if field.dataType == StringType() and contract.max_length is not None
    ]
    values = {name: f"{image}.{quote(name)}" for name in schema.names}
    is_missing = {
        name: select_by_op(
            *(is_missing_or_null("_sent", [side, name]) for side in ("before", "after"))
        )
        for name in schema.names
    }
    rules = {
        "no_value": [f"{quote(json_column)} IS NULL"],
        "not_json": ["_envelope IS NULL"],
        "bad_op": [
            "_envelope.op IS NULL",
            f"_envelope.op NOT IN ({', '.join(map(literal, OPERATIONS))})",
        ],
        "no_image": [f"{image} IS NULL"],
        "missing_field": [
            f"({values[name]} IS NULL AND {is_missing[name]})" for name in required
        ],
        "bad_type": [
            *(f"{values[name]} IS NULL" for name in required),
            *(
                f"({values[name]} IS NULL AND NOT {is_missing[name]})"
                for name in contract.optional
            ),
        ],
        "too_long": [
            f"length({values[name]}) > {contract.max_length}" for name in length_limited
        ],
    }
    branches = (
        f"WHEN {' OR '.join(conditions)} THEN '{reason}'"
        for reason, conditions in rules.items()
        if conditions
    )
    return F.expr(f"CASE {' '.join(branches)} END")


def route_topics(
    subscribe: Subscribe,
    topic_schemas: Mapping[str, str],
    folder: str,
    interval: str | None = None,
) -> None:
    """Route each topic's messages to ``route=validated`` or ``route=dead_letter`` in ``<folder>/<topic>.parquet``.

    Both partitions are committed atomically, so a message reaches exactly one of them, even across restarts.
    """
    queries = []
    for topic, row_ddl in topic_schemas.items():
        messages = subscribe(re.escape(topic))
        path = table_path(folder, topic)
        writer = validate(messages, row_ddl).writeStream.format("parquet")
        writer = writer.partitionBy("route").options(path=path, compression=COMPRESSION)
        queries.append(start(messages.sparkSession, writer, path, interval))
    await_all(*queries)


def read_routed(
    spark: SparkSession, folder: str, topic: str, row_ddl: str
) -> DataFrame:
    """Read a topic's validated and dead-letter messages. Filtering on ``route`` prunes the other partition."""
    schema = f"{change_log_schema(row_ddl)}, original_text string, reason string, route string"
    return Table(topic, schema).read(spark, folder)


def profile_observed_fields(
    messages: DataFrame, topic_schemas: Mapping[str, str]
) -> DataFrame:
    """Return every field and JSON type observed in an ``after`` image, and whether the schema declares it.

    Replays are deduplicated after each message is reduced to its list of fields, to avoid shuffling the raw JSON.
    """
    filtered_df = repartition_if_small(
        messages.where(F.col("topic").isin(*topic_schemas))
    )
    field_types = F.expr(
        f"map_entries(transform_values(envelope.after, (name, value) -> {json_type('value')}))"
    )
    envelope_schema = StructType.fromDDL("after map<string, variant>")
    parsed_df = with_typed_object(
        filtered_df, "record_value", envelope_schema, "envelope", variant="_sent"
    )
    schema_counts = count_records(
        parsed_df.withColumn("shape", field_types),
        ["topic", "shape"],
        first_ms=(F.min, "record_timestamp"),
        last_ms=(F.max, "record_timestamp"),
    )
    is_declared = " OR ".join(
        f"(topic = {literal(topic)} AND field = {literal(field.name)} "
        f"AND json_type = '{to_json_type(field.dataType)}')"
        for topic, row_ddl in topic_schemas.items()
        for field in StructType.fromDDL(row_ddl)
    )
    last_entry_per_key = "filter(shape, (entry, at) -> NOT array_contains(slice(shape.key, at + 2, size(shape)), entry.key))"
    # inline_outer stops Spark from inferring a filter on the shape column, which would parse every message twice.
    return (
        schema_counts.selectExpr(
            "*", f"inline_outer({last_entry_per_key}) AS (field, json_type)"
        )
        .where("field IS NOT NULL")
        .groupBy("topic", "field", "json_type")
        .agg(
            F.sum("records").alias("messages"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
        )
        .withColumn("declared", F.expr(is_declared))
    )
