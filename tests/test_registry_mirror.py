"""Test streaming reads of landed Avro topics and their typed mirror tables. The short messages are synthetic."""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import DataType

from millrace.functions.widening import can_scan_as
from millrace.plans import streams
from millrace.sources.commit_log import CommitLog
from millrace.sources.evolving_table import is_schema_change
from millrace.sources.registry import read_registry
from millrace.sources.tables import (
    BROKER_RECORDS,
    PAYMENT_TOPIC,
    REGISTRY_SCHEMAS,
    USER_TOPIC,
)
from millrace.streaming.changes import build_mirror_table
from millrace.streaming.live_table import LiveTable
from millrace.streaming.registry_landing import RegistryLanding
from tests.plain_avro import decode, record
from tests.support import collect_rows, stopping


def version(version_number: int, **fields: str) -> tuple:
    images = {"before": ["null", record("Row", **fields)], "after": ["null", "Row"]}
    envelope = record(
        "Envelope",
        **images,
        source=record("Source", lsn="long", ts_ms="long"),
        op="string",
    )
    return (
        version_number,
        f"{PAYMENT_TOPIC}-value",
        version_number,
        json.dumps(envelope),
    )


NARROW_SCHEMA = version(1, id="string", amount="int")
WIDE_SCHEMA = version(2, id="string", amount="long", currency="string")


def encoded(value: int | str) -> bytes:
    if isinstance(value, str):
        return encoded(len(value)) + value.encode()
    *leading_bytes, last_byte = (
        2 * value >> shift & 127 for shift in range(0, value.bit_length() + 1, 7)
    )
    return bytes([*(byte | 128 for byte in leading_bytes), last_byte])


def message(lsn: int, schema: tuple, op: str, *row: int | str) -> tuple:
    images = (1, *row, 0) if op == "d" else (0, 1, *row)
    return (
        lsn,
        0,
        PAYMENT_TOPIC,
        0,
        None,
        schema[0].to_bytes(5) + b"".join(map(encoded, (*images, lsn, 0, op))),
    )


def reference_mirror(spark, data_dir: str, topic: str) -> dict[str, dict]:
    registered = (
        schema
        for schema in read_registry(spark, data_dir)
        if schema.subject == f"{topic}-value"
    )
    schemas = {
        schema.schema_id.to_bytes(5): json.loads(schema.text) for schema in registered
    }
    changes = {}
    for broker_record in (
        BROKER_RECORDS.read(spark, data_dir)
        .where(f"topic = '{topic}' AND record_value IS NOT NULL")
        .collect()
    ):
        try:
            envelope = decode(
                schemas[bytes(broker_record.record_value[:5])],
                broker_record.record_value[5:],
            )
        except (KeyError, ValueError):
            continue
        op, lsn = envelope["op"], (envelope["source"] or {}).get("lsn")
        row = envelope["before" if op == "d" else "after"] or {}
        if op in ("c", "u", "d", "r") and lsn is not None and row.get("id") is not None:
            changes[
                lsn, broker_record.record_partition, broker_record.record_offset
            ] = op, {**row, "last_lsn": lsn}
    latest_by_id = {row["id"]: (op, row) for _, (op, row) in sorted(changes.items())}
    return {key: filled(row) for key, (op, row) in latest_by_id.items() if op != "d"}


def filled(row: dict) -> dict:
    return {name: value for name, value in row.items() if value is not None}


@pytest.mark.parametrize(
    ("topic", "added"), [(PAYMENT_TOPIC, "fee"), (USER_TOPIC, "settings")]
)
def test_mirror_matches_reference_replay_of_sample_topic(spark, data_dir, topic, added):
    rows = streams.registry_mirror(spark, data_dir, topic).collect()
    expected = reference_mirror(spark, data_dir, topic)
    assert (
        len(rows) == len(expected)
        and {row.id: filled(row.asDict()) for row in rows} == expected
    )
    assert any(row[added] for row in rows)


def test_jobs_with_explicit_schemas_can_consume_landed_topic(spark, tiny_dir, target):
    mirror_df = streams.registry_mirror(spark, tiny_dir, target_dir=target)
    merged_df = streams.merged_payments(spark, f"{target}/landing")
    columns = ("id", "user_id", "last_lsn")
    assert collect_rows(merged_df, *columns) == collect_rows(mirror_df, *columns) != []


def test_changes_with_late_schemas_are_applied_in_lsn_order(
    spark, deliver, source, target
):
    def run_mirror():
        return collect_rows(streams.registry_mirror(spark, source, target_dir=target))

    inserts = [
        message(1, NARROW_SCHEMA, "c", "a", 5),
        message(2, NARROW_SCHEMA, "c", "b", 6),
        message(3, NARROW_SCHEMA, "c", "c", 7),
    ]
    updates = [
        message(4, WIDE_SCHEMA, "u", "a", 2**40, "EUR"),
        message(5, WIDE_SCHEMA, "u", "b", 8, "USD"),
    ]
    deliver(BROKER_RECORDS, *inserts, *updates, message(6, NARROW_SCHEMA, "d", "b", 8))
    deliver(REGISTRY_SCHEMAS)
    assert run_mirror() == []
    deliver(REGISTRY_SCHEMAS, NARROW_SCHEMA)
    assert run_mirror() == [("a", 5, 1), ("c", 7, 3)]
    deliver(REGISTRY_SCHEMAS, WIDE_SCHEMA)
    assert run_mirror() == [("a", 2**40, "EUR", 4), ("c", 7, None, 3)]


def test_running_mirror_evolves_schema_with_new_columns(spark, deliver, source, target):
    session = spark.newSession()

    def wait_for_rows(*expected):
        deadline = time.monotonic() + 120
        while not future.done() and time.monotonic() < deadline:
            landed_df = RegistryLanding(spark, source, f"{target}/landing").stream(
                PAYMENT_TOPIC
            )
            if landed_df is not None and collect_rows(
                build_mirror_table(landed_df, f"{target}/copy").read().drop("amount")
            ) == [*expected]:
                return
            time.sleep(0.5)
        pytest.fail(
            f"the copy never held {expected}: {future.done() and future.exception()}"
        )

    deliver(REGISTRY_SCHEMAS, NARROW_SCHEMA)
    deliver(BROKER_RECORDS, message(1, NARROW_SCHEMA, "c", "a", 5))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.registry_mirror,
            session,
            source,
            target_dir=target,
            interval="200 milliseconds",
        )
        try:
            wait_for_rows(("a", 1))
            deliver(REGISTRY_SCHEMAS, WIDE_SCHEMA)
            deliver(BROKER_RECORDS, message(2, WIDE_SCHEMA, "c", "b", 2**40, "EUR"))
            wait_for_rows(("a", None, 1), ("b", "EUR", 2))
        finally:
            for query in session.streams.active:
                query.stop()
    assert collect_rows(future.result()) == [("a", 5, None, 1), ("b", 2**40, "EUR", 2)]


def test_stream_reads_messages_exactly_once_despite_writer_crash_before_commit(
    spark, deliver, source, target
):
    def run_landing():
        streams.registry_landing(spark, source, target_dir=f"{target}/landing")

    def consume_stream(output_dir="seen", status_expr="status"):
        landed_df = RegistryLanding(spark, source, f"{target}/landing").stream(
            PAYMENT_TOPIC
        )
        return collect_rows(
            LiveTable.appending(
                landed_df.selectExpr("record_offset", status_expr),
                f"{target}/{output_dir}",
            ).catch_up()
        )

    deliver(REGISTRY_SCHEMAS, NARROW_SCHEMA)
    deliver(
        BROKER_RECORDS,
        message(1, NARROW_SCHEMA, "c", "a", 5),
        message(2, WIDE_SCHEMA, "c", "b", 6, "EUR"),
    )
    run_landing()
    assert consume_stream() == [(1, "decoded")]
    deliver(REGISTRY_SCHEMAS, WIDE_SCHEMA)
    with stopping(CommitLog, "claim"), pytest.raises(OSError):
        run_landing()
    with pytest.raises(StreamingQueryException) as uncommitted_error:
        consume_stream()
    run_landing()
    assert consume_stream() == [(1, "decoded"), (2, "decoded")]
    with pytest.raises(StreamingQueryException) as cast_error:
        consume_stream("failing", "int(status) AS status")
    assert is_schema_change(uncommitted_error.value) and not is_schema_change(
        cast_error.value
    )


@pytest.mark.parametrize(
    ("value", "wanted"),
    [
        ("7", "double"),
        ("7", "decimal(12,2)"),
        ("1.5", "decimal(21,4)"),
        ("'a'", "binary"),
        ("array(7)", "array<bigint>"),
    ],
)
def test_parquet_reader_supports_widening_allowed_by_can_scan_as(
    spark, target, value, wanted
):
    df = spark.sql(f"SELECT {value} AS v")
    df.write.parquet(target)
    assert can_scan_as(df.schema["v"].dataType, DataType.fromDDL(wanted))
    assert (
        spark.read.schema(f"v {wanted}").parquet(target).collect()
        == df.select(df.v.cast(wanted)).collect()
    )


def test_mirror_rejects_numeric_to_string_schema_change(spark, deliver, source, target):
    string_schema = version(2, id="string", amount="string")
    deliver(REGISTRY_SCHEMAS, NARROW_SCHEMA, string_schema)
    deliver(BROKER_RECORDS, message(1, NARROW_SCHEMA, "c", "a", 5))
    streams.registry_mirror(spark, source, target_dir=target)
    deliver(BROKER_RECORDS, message(2, string_schema, "c", "b", "six"))
    with pytest.raises(ValueError, match="only a batch read"):
        streams.registry_mirror(spark, source, target_dir=target)
