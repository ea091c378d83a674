"""Read a schema registry and check its versions for compatibility with each other and with produced messages."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.avro_schemas import parse_schema, find_compatibility_errors
from millrace.functions.avro_values import extract_schema_id
from millrace.functions.measures import total
from millrace.operators.changelog import count_records
from millrace.operators.frames import local_frame
from millrace.sources.tables import REGISTRY_SCHEMAS

VALUE_SUFFIX = "-value"
TIMEOUT_SECONDS = 30
# Capped because jobs hold the schema listing in driver memory and broadcast its ids.
MAX_SCHEMAS = 100_000

_COMPATIBILITY_SCHEMA = "schema_id bigint, subject string, version int, previous_id bigint, backward boolean, forward boolean"


class RegisteredSchema(NamedTuple):
    """One schema version of a subject. A topic's value schemas use the subject ``<topic>-value``."""

    subject: str
    version: int
    schema_id: int | None
    text: str


def read_registry(spark: SparkSession, registry: str) -> list[RegisteredSchema]:
    """Return all schemas, sorted by subject and version.

    ``registry`` is a schema registry URL or a directory containing the ``registry_schemas`` table.
    """
    if registry.startswith(("http://", "https://")):
        with urlopen(
            f"{registry.rstrip('/')}/schemas", timeout=TIMEOUT_SECONDS
        ) as response:
            avro_entries = (
                entry
                for entry in json.load(response)
                if entry.get("schemaType", "AVRO") == "AVRO"
            )
        schema_rows = [
            (entry["subject"], entry["version"], entry["id"], entry["schema"])
            for entry in avro_entries
        ]
    else:
        schemas_df = REGISTRY_SCHEMAS.read(spark, registry).select(
            "subject", "version", "schema_id", "schema_text"
        )
        schema_rows = schemas_df.take(MAX_SCHEMAS + 1)
    if len(schema_rows) > MAX_SCHEMAS:
        raise ValueError(f"{registry} lists more than {MAX_SCHEMAS} schemas")
    return sorted(map(RegisteredSchema._make, schema_rows))


def with_registered_id(
    messages: DataFrame, schemas: Iterable[RegisteredSchema]
) -> DataFrame:
    """Add ``schema_id`` from each value's wire-format header, and ``registered_id`` if registered for the topic."""
    keys = [(schema.subject, schema.schema_id) for schema in schemas]
    registered_df = local_frame(
        messages.sparkSession,
        list(dict.fromkeys(keys)),
        "subject string, registered_id bigint",
    )
    join_condition = F.expr(
        f"topic || '{VALUE_SUFFIX}' = subject AND schema_id = registered_id"
    )
    messages_with_id = messages.withColumn(
        "schema_id", extract_schema_id("record_value")
    )
    return messages_with_id.join(F.broadcast(registered_df), join_condition, "left")


def check_schema_compatibility(
    schemas: Sequence[RegisteredSchema], messages: DataFrame
) -> DataFrame:
    """Check each schema against the previous version of its subject and return one row per schema.

    ``schemas`` must be sorted as by ``read_registry``. A schema is ``backward`` compatible if it can read all data
    written with the previous version, and ``forward`` compatible if the reverse holds; ``detail`` lists the
    incompatible fields. The ``messages`` column counts messages written with the schema, and ``unreadable_messages``
    counts those of any version that a consumer using it may fail to read. Replayed messages are counted once.
    """
    spark = messages.sparkSession
    results = []
    reader_writer_pairs = []
    for subject, versions in groupby(schemas, attrgetter("subject")):
        parsed = {schema: parse_schema(spark, schema.text) for schema in versions}
        previous = None
        for schema, current_schema in parsed.items():
            compatibility = (None, None, None)
            detail = "" if current_schema else "invalid schema"
            if previous:
                backward_errors = find_compatibility_errors(
                    current_schema, parsed[previous]
                )
                forward_errors = find_compatibility_errors(
                    parsed[previous], current_schema
                )
                compatibility = (
                    previous.schema_id,
                    not backward_errors,
                    not forward_errors,
                )
                errors_by_direction = {
                    "backward": backward_errors,
                    "forward": forward_errors,
                }.items()
                detail = "; ".join(
                    f"not {direction}, at {error}"
                    for direction, errors in errors_by_direction
                    for error in errors
                )
            for writer, writer_schema in parsed.items():
                if (
                    unreadable := bool(
                        find_compatibility_errors(current_schema, writer_schema)
                    )
                ) or writer is schema:
                    reader_writer_pairs.append(
                        (
                            len(results),
                            subject,
                            writer.schema_id,
                            writer is schema,
                            unreadable,
                        )
                    )
            results.append(
                (
                    len(results),
                    schema.schema_id,
                    subject,
                    schema.version,
                    *compatibility,
                    detail,
                )
            )
            previous = schema

    join_keys = ["subject", "registered_id"]
    writer_counts = count_records(
        with_registered_id(messages, schemas).where("registered_id IS NOT NULL"),
        join_keys,
    )
    reader_counts = (
        local_frame(
            spark,
            reader_writer_pairs,
            "number int, subject string, registered_id bigint, own boolean, unreadable boolean",
        )
        .join(writer_counts, join_keys, "left")
        .groupBy("number")
        .agg(
            total(F.expr("IF(own, records, 0)")).alias("messages"),
            total(F.expr("IF(unreadable, records, 0)")).alias("unreadable_messages"),
        )
    )
    report = local_frame(
        spark, results, f"number int, {_COMPATIBILITY_SCHEMA}, detail string"
    ).join(reader_counts, "number")
    return report.select(*report.drop("number", "detail").columns, "detail")
