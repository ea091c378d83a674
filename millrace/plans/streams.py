"""Streaming jobs. Each processes all available input and returns its output; reruns resume from the checkpoint.

Given a trigger ``interval`` such as "1 minute", a job instead runs until it is stopped. Jobs that read topics also
accept ``kafka://<servers>`` as ``data_dir``, and ``topics`` maps each topic to its row schema.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.widening import conform_to_schema
from millrace.operators.changelog import RECORD_KEY, image_field
from millrace.operators.frames import local_frame, union_by_name, union_with_label
from millrace.session import new_checkpoint_dir
from millrace.sources import broker
from millrace.sources.tables import (
    MINIMAL_PAYMENT_CHANGES,
    MINIMAL_USER_CHANGES,
    BROKER_RECORDS,
    GROUND_TRUTH,
    PAYMENT_ROW,
    PAYMENT_TOPIC,
    PREDICTIONS,
    RAW_ORDERS,
    RAW_PAYMENTS,
    TOPIC_ROWS,
    change_log_schema,
)
from millrace.streaming import changes, orders, predictions
from millrace.streaming.landing import land_topics, parse_envelopes, read_landed
from millrace.streaming.live_table import LiveTable
from millrace.streaming.registry_landing import RegistryLanding
from millrace.streaming.registry_mirror import RegistryMirror
from millrace.streaming.runner import (
    await_all,
    replay_table,
    replay_topic_source,
    topic_source,
)
from millrace.streaming.schema_mirror import SchemaMirror
from millrace.streaming.validation import read_routed, route_topics

BATCHES = 3

# Row fields returned by ``registry_landing``. The landed data itself retains every field.
_LANDED_ROW_SCHEMA = (
    "id string, name string, email string, address string, locale string, settings map<string, string>, "
    "user_id string, amount bigint, currency string, tags array<string>, token string, fee decimal(9,2), "
    "rate double, settled boolean, note string"
)


def change_events(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    prefix: str = "cdc",
    schemas: Sequence[str] = ("public",),
    tables: Sequence[str] = ("payment",),
    row: str = PAYMENT_ROW,
    interval: str | None = None,
) -> DataFrame:
    """Stream typed, flattened CDC events to a directory. The selected tables must share the ``row`` schema."""
    events_df = parse_envelopes(
        topic_source(spark, data_dir)(
            broker.build_topic_pattern(prefix, schemas, tables)
        ),
        row,
    )
    fields = (image_field(name).alias(name) for name in StructType.fromDDL(row).names)
    flattened_df = events_df.select(
        "topic", *RECORD_KEY, "record_value.op", "record_value.source.lsn", *fields
    )
    return LiveTable.appending(
        flattened_df, target_dir or new_checkpoint_dir(spark, "change-events")
    ).catch_up(interval)


def stream_landing(
    spark: SparkSession,
    data_dir: str,
    topics: Mapping[str, str] = TOPIC_ROWS,
    target_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Land CDC topics as typed Parquet change logs for the batch jobs, and return the landed records."""
    target_dir = target_dir or new_checkpoint_dir(spark, "landing")
    land_topics(topic_source(spark, data_dir), topics, target_dir, interval)
    return landed_records(spark, target_dir, topics)


def registry_landing(
    spark: SparkSession,
    data_dir: str,
    registry: str | None = None,
    target_dir: str | None = None,
    prefix: str = "cdc.public.",
    interval: str | None = None,
) -> DataFrame:
    """Land all Avro topics starting with ``prefix`` using a schema registry, and return the landed records.

    ``registry`` is the registry URL or a directory containing ``registry_schemas``, and defaults to ``data_dir``.
    A message with an unregistered schema is retained as raw bytes and lands in the first batch or run after the
    schema is registered.
    """
    landing = RegistryLanding(
        spark, registry or data_dir, target_dir or new_checkpoint_dir(spark, "landing")
    )
    messages_df = topic_source(spark, data_dir, BROKER_RECORDS)(
        f"(?s){re.escape(prefix)}.*"
    )
    await_all(landing.start(messages_df, interval))

    common_schema = StructType.fromDDL(
        f"topic string, {change_log_schema(_LANDED_ROW_SCHEMA)}, status string, schema_id bigint"
    )
    topic_dfs = (
        conform_to_schema(df.withColumn("topic", F.lit(topic)), common_schema)
        for topic, df in landing.read().items()
    )
    settings_expr = "transform(sort_array(map_entries(after.settings)), entry -> concat_ws('=', entry.key, entry.value))"
    string_exprs = {
        "settings": f"array_join({settings_expr}, ',')",
        "tags": "array_join(after.tags, ',')",
    }
    field_exprs = (
        f"{string_exprs.get(name, f'after.{name}')} AS {name}"
        for name in StructType.fromDDL(_LANDED_ROW_SCHEMA).names[1:]
    )
    landed_df = union_by_name(
        [local_frame(spark, [], common_schema), *topic_dfs]
    ).select("*", "record_value.*")
    id_exprs = (
        "transaction.id AS transaction_id",
        "before.id AS before_id",
        "after.id AS after_id",
    )
    return landed_df.selectExpr(
        "topic",
        *RECORD_KEY,
        "record_timestamp",
        "status",
        "schema_id",
        "op",
        "source.lsn",
        *id_exprs,
        *field_exprs,
    )


def registry_mirror(
    spark: SparkSession,
    data_dir: str,
    topic: str = PAYMENT_TOPIC,
    key: str = "id",
    registry: str | None = None,
    target_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a typed mirror of a table from its Avro CDC topic, with the columns of every schema version used.

    Columns are added and widened while the job runs. A change whose schema is registered late is applied after
    registration, unless a newer change to the same row has superseded it.
    """
    target_dir = target_dir or new_checkpoint_dir(spark, "registry-mirror")
    landing = RegistryLanding(spark, registry or data_dir, f"{target_dir}/landing")
    messages_df = topic_source(spark, data_dir, BROKER_RECORDS)(re.escape(topic))
    return RegistryMirror(landing, topic, f"{target_dir}/copy", key).catch_up(
        messages_df, interval
    )


def landed_records(
    spark: SparkSession, data_dir: str, topics: Mapping[str, str] = TOPIC_ROWS
) -> DataFrame:
    """Return the main fields of every record in a landing directory; fields not in a topic's schema are null."""

    def read_topic_records(topic: str, row: str) -> DataFrame:
        def cast_field(image: str, name: str, sql_type: str) -> str:
            field_expr = (
                f"record_value.{image}.{name}"
                if name in StructType.fromDDL(row).names
                else "NULL"
            )
            return f"try_cast({field_expr} AS {sql_type})"

        return read_landed(spark, data_dir, topic, row).selectExpr(
            *RECORD_KEY,
            "record_timestamp",
            "record_value IS NOT NULL AS has_envelope",
            "record_value.op",
            "record_value.source.lsn",
            f"{cast_field('before', 'id', 'string')} AS before_id",
            f"{cast_field('after', 'id', 'string')} AS after_id",
            f"{cast_field('after', 'name', 'string')} AS name",
            f"{cast_field('after', 'amount', 'int')} AS amount",
        )

    return union_with_label(
        {topic: read_topic_records(topic, row) for topic, row in topics.items()},
        "topic",
    )


def contract_split(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    topics: Mapping[str, str] = TOPIC_ROWS,
    interval: str | None = None,
) -> DataFrame:
    """Route each CDC message to the validated or dead-letter output, and return its route and rejection reason."""
    target_dir = target_dir or new_checkpoint_dir(spark, "routed")
    route_topics(topic_source(spark, data_dir), topics, target_dir, interval)
    columns = ("record_partition", "record_offset", "route", "reason")
    routed_dfs = {
        topic: read_routed(spark, target_dir, topic, row).select(*columns)
        for topic, row in topics.items()
    }
    return union_with_label(routed_dfs, "topic")


def schema_mirror(
    spark: SparkSession,
    data_dir: str,
    schema: str = "public",
    target_dir: str | None = None,
    prefix: str = "cdc",
    batches: int = BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Mirror every table in a database schema, adding tables and columns as they appear, and return all cells."""
    target_dir = target_dir or new_checkpoint_dir(spark, "schema-mirror")
    topic_prefix = f"{prefix}.{schema}."
    messages_df = replay_topic_source(spark, data_dir, batches, target_dir)(
        f"(?s){re.escape(topic_prefix)}.*"
    )
    return (
        SchemaMirror(spark, f"{target_dir}/tables")
        .follow(messages_df, topic_prefix)
        .catch_up(interval)
    )


def merged_payments(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    batches: int = BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a mirror of the payment table by merging inserts, updates and deletes into it."""
    target_dir = target_dir or new_checkpoint_dir(spark, "payment-mirror")
    change_stream = replay_table(
        spark, data_dir, MINIMAL_PAYMENT_CHANGES, batches, target_dir
    )
    return changes.build_mirror_table(change_stream, f"{target_dir}/payments").catch_up(
        interval
    )


def stream_replay_removal(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    batches: int = BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate payment changes, regardless of how often or how late they are redelivered."""
    target_dir = target_dir or new_checkpoint_dir(spark, "first-deliveries")
    change_stream = replay_table(
        spark, data_dir, MINIMAL_PAYMENT_CHANGES, batches, target_dir
    )
    field_aliases = {"id": "payment_id", "user_id": "user_id", "amount": "amount"}
    return changes.first_deliveries(
        change_stream, f"{target_dir}/first_deliveries", field_aliases
    ).catch_up(interval)


def stream_latest_payments(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    batches: int = BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each user's three latest payment records without rereading the change log."""
    target_dir = target_dir or new_checkpoint_dir(spark, "latest-payments")
    change_stream = replay_table(
        spark, data_dir, MINIMAL_PAYMENT_CHANGES, batches, target_dir
    )
    return changes.latest_payments(
        change_stream, f"{target_dir}/latest_payments"
    ).catch_up(interval)


def stream_user_totals(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    batches: int = BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each user's name, payment count and total amount from the user and payment change streams."""
    target_dir = target_dir or new_checkpoint_dir(spark, "user-totals")
    tables = (MINIMAL_USER_CHANGES, MINIMAL_PAYMENT_CHANGES)
    change_streams = (
        replay_table(spark, data_dir, table, batches, target_dir) for table in tables
    )
    return changes.user_totals(*change_streams, f"{target_dir}/user_totals").catch_up(
        interval
    )


def orders_mart_incremental(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    batches: int = BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the orders mart from new orders and early- or late-arriving payments."""
    target_dir = target_dir or new_checkpoint_dir(spark, "orders-mart")
    streams = (
        replay_table(spark, data_dir, table, batches, target_dir)
        for table in (RAW_ORDERS, RAW_PAYMENTS)
    )
    return orders.orders_mart(*streams, f"{target_dir}/orders_mart").catch_up(interval)


def prediction_collect(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    batches: int = BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Merge predictions and their late-arriving or corrected labels into one monitoring table."""
    target_dir = target_dir or new_checkpoint_dir(spark, "monitoring")
    streams = (
        replay_table(spark, data_dir, table, batches, target_dir)
        for table in (PREDICTIONS, GROUND_TRUTH)
    )
    table = predictions.build_monitoring_table(
        *streams, f"{target_dir}/{predictions.MONITORING_TABLE}"
    )
    monitoring_df = table.catch_up(interval)
    return monitoring_df.select(
        "prediction_id",
        "model_name",
        "ts",
        "score",
        "prediction",
        "label",
        "labeled_at",
    )


def stream_quality_metrics(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    batches: int = BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Count missing features and invalid scores in the prediction stream, per model and hour."""
    target_dir = target_dir or new_checkpoint_dir(spark, "hourly-quality")
    stream = replay_table(spark, data_dir, PREDICTIONS, batches, target_dir)
    return predictions.hourly_quality(stream, f"{target_dir}/hourly_quality").catch_up(
        interval
    )
