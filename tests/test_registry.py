"""Test Avro topic ingestion with schema registry types. The short payloads, valid or malformed, are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import DataType

from millrace.functions.avro_schemas import (
    parse_schema,
    find_compatibility_errors,
    to_spark_type,
)
from millrace.functions.widening import widened
from millrace.plans import change_logs, contracts, streams
from millrace.sources.commit_log import CommitLog
from millrace.sources.evolving_table import EvolvingTable
from millrace.sources.registry import read_registry
from millrace.sources.storage import read_table
from millrace.sources.tables import BROKER_RECORDS, PAYMENT_TOPIC, REGISTRY_SCHEMAS
from millrace.streaming.registry_landing import RegistryLanding
from millrace.streaming.runner import stream_table
from tests.plain_avro import decode, optional, record
from tests.support import assert_same_rows, collect_rows, stopping

SUBJECT = f"{PAYMENT_TOPIC}-value"
ROW_FIELDS = "name email address locale settings user_id amount currency tags token fee rate settled note".split()


def envelope(**fields) -> str:
    row_schema = {**record("Row", **fields), "namespace": "shop"}
    return json.dumps(
        record(
            "Envelope",
            before=["null", row_schema],
            after=["null", "shop.Row"],
            op={"type": "string"},
        )
    )


SCHEMA_V1 = 1, SUBJECT, 1, envelope(id="string", amount="int")
ADDED_FIELDS = {
    "settled": "boolean",
    "tags": {"type": "array", "items": "string"},
    "settings": {"type": "map", "values": "int"},
    "token": {"type": "fixed", "name": "Token", "size": 1},
}
SCHEMA_V2 = 258, SUBJECT, 2, envelope(amount="long", **ADDED_FIELDS, id="string")
V1_PAYLOAD = b"\0\0\0\0\x01" + b"\x00\x02\x02p\xd8\x04\x02c"
V2_PAYLOAD = (
    b"\0\0\0\x01\x02"
    + b"\x00\x02\x80\x80\x80\x80\x20\x01"
    + b"\x02\x02t\x00\x02\x02k\x02\x00\xff\x02q\x02u"
)


def make_broker_records(
    first_offset: int, *values: bytes | None, topic: str = PAYMENT_TOPIC
) -> list[tuple]:
    return [
        (offset, 0, topic, 0, None, value)
        for offset, value in enumerate(values, start=first_offset)
    ]


def reference_landed_record(message, schemas) -> tuple:
    value, status, schema_id, decoded = message.record_value, "tombstone", None, {}
    if value is not None:
        status = "unframed"
    if value and len(value) >= 5 and value[0] == 0:
        status = "unknown_schema"
        schema_id = int.from_bytes(value[1:5], signed=True)
    if schema := schemas.get((f"{message.topic}-value", schema_id)):
        try:
            status, decoded = "decoded", decode(schema, value[5:])
        except ValueError:
            status = "corrupt"
    source, transaction, before, after = (
        decoded.get(name) or {} for name in ("source", "transaction", "before", "after")
    )
    formatters = {
        "token": bytes.hex,
        "tags": ",".join,
        "settings": lambda s: ",".join(map("=".join, sorted(s.items()))),
    }
    after |= {
        name: formatter(after[name])
        for name, formatter in formatters.items()
        if after.get(name) is not None
    }
    metadata = (
        message.topic,
        message.record_partition,
        message.record_offset,
        message.record_timestamp,
    )
    ids = (part.get("id") for part in (transaction, before, after))
    return (
        *metadata,
        status,
        schema_id,
        decoded.get("op"),
        source.get("lsn"),
        *ids,
        *map(after.get, ROW_FIELDS),
    )


def test_landed_sample_records_match_reference_decoder(spark, data_dir, tmp_path):
    schemas = {
        (schema.subject, schema.schema_id): json.loads(schema.text)
        for schema in read_registry(spark, data_dir)
    }
    messages = (
        BROKER_RECORDS.read(spark, data_dir)
        .where("startswith(topic, 'cdc.public.')")
        .collect()
    )
    landed_df = streams.registry_landing(
        spark.newSession(), data_dir, target_dir=str(tmp_path)
    )
    assert_same_rows(
        landed_df.collect(),
        [reference_landed_record(message, schemas) for message in messages],
    )
    assert (
        landed_df.columns[-14:] == ROW_FIELDS
        and len(set(collect_rows(landed_df, "status"))) == 5
    )

    types = dict(
        read_table(spark, str(tmp_path), PAYMENT_TOPIC)
        .select("record_value.after.*")
        .dtypes
    )
    expected = {
        "amount": "bigint",
        "tags": "array<string>",
        "token": "binary",
        "fee": "decimal(9,2)",
    }
    assert expected.items() <= types.items()
    assert (
        pq.read_metadata(next(tmp_path.rglob("part-*")))
        .row_group(0)
        .column(0)
        .compression
        == "UNCOMPRESSED"
    )
    assert (
        change_logs.payment_after_images(spark, str(tmp_path)).dropna().count() > 1000
    )


def test_messages_decode_with_writer_schema_or_retain_raw_bytes(
    spark, deliver, source, target
):
    undecodable = [
        V1_PAYLOAD[:-1],
        V1_PAYLOAD + b"x",
        b"\0\xff\xff\xff\xff" + V1_PAYLOAD[5:],
        b"\x01" + V1_PAYLOAD[1:],
        b"",
        b"\0\0\0\0\x09",
        None,
    ]
    deliver(
        BROKER_RECORDS,
        *make_broker_records(0, V1_PAYLOAD, V2_PAYLOAD, *undecodable),
        *make_broker_records(9, V1_PAYLOAD, topic="cdc.public.a/é"),
    )
    deliver(REGISTRY_SCHEMAS, SCHEMA_V1, SCHEMA_V2, (9, SUBJECT, 3, "not a schema"))
    landed_df = streams.registry_landing(spark, source, target_dir=target)
    assert collect_rows(
        landed_df.where("op IS NOT NULL"), "op", "after_id", "amount", *ADDED_FIELDS
    ) == [
        ("c", "p", 300, None, None, None, None),
        ("u", "q", 2**32, True, "t", "k=1", "ff"),
    ]
    assert [
        row[1:]
        for row in collect_rows(landed_df, "record_offset", "status", "schema_id")[2:]
    ] == [
        *[("corrupt", 1)] * 2,
        ("unknown_schema", -1),
        *[("unframed", None)] * 2,
        ("corrupt", 9),
        ("tombstone", None),
        ("unknown_schema", 1),
    ]
    raw_values = collect_rows(
        read_table(spark, target, PAYMENT_TOPIC), "record_offset", "raw_value"
    )
    assert raw_values == list(enumerate([None, None, *undecodable]))


def test_registering_schema_mid_stream_loses_no_messages(
    spark, deliver, source, target
):
    def process_and_collect():
        query.processAllAvailable()
        return collect_rows(
            landing.read()[PAYMENT_TOPIC],
            "record_offset",
            "status",
            "record_value.after.amount",
        )

    deliver(REGISTRY_SCHEMAS, SCHEMA_V1)
    deliver(BROKER_RECORDS, *make_broker_records(0, V1_PAYLOAD, V2_PAYLOAD))
    landing = RegistryLanding(spark, source, target)
    query = landing.start(
        stream_table(spark, source, BROKER_RECORDS), "100 milliseconds"
    )
    try:
        assert process_and_collect() == [
            (0, "decoded", 300),
            (1, "unknown_schema", None),
        ]
        deliver(REGISTRY_SCHEMAS, SCHEMA_V2)
        deliver(BROKER_RECORDS, *make_broker_records(2, V1_PAYLOAD))
        assert process_and_collect() == [
            (0, "decoded", 300),
            (1, "decoded", 2**32),
            (2, "decoded", 300),
        ]
    finally:
        query.stop()


def test_pending_messages_land_exactly_once_despite_crashes_before_and_after_commit(
    spark, deliver, source, target
):
    def run_landing():
        return collect_rows(
            streams.registry_landing(spark, source, target_dir=target),
            "record_offset",
            "status",
        )

    deliver(REGISTRY_SCHEMAS, (1, "other-value", 1, SCHEMA_V1[3]))
    deliver(
        BROKER_RECORDS,
        *make_broker_records(0, V1_PAYLOAD, V2_PAYLOAD),
        *make_broker_records(1, V2_PAYLOAD),
    )
    with stopping(EvolvingTable, "append", after=True), pytest.raises(
        StreamingQueryException
    ):
        run_landing()
    deliver(REGISTRY_SCHEMAS, SCHEMA_V1, SCHEMA_V2)
    for fail_after_commit in (False, True):
        with stopping(CommitLog, "claim", fail_after_commit), pytest.raises(OSError):
            run_landing()
    assert (
        run_landing()
        == run_landing()
        == [(0, "decoded"), (1, "decoded"), (1, "decoded")]
    )


def test_landing_preserves_values_of_logical_union_and_evolved_types(
    spark, deliver, source, target
):
    decimal_type = {
        "type": "bytes",
        "logicalType": "decimal",
        "precision": 2,
        "scale": 1,
    }
    date_type = {"type": "int", "logicalType": "date"}
    timestamp_type = {"type": "long", "logicalType": "local-timestamp-millis"}
    old_schema = record(
        "Row",
        day=date_type,
        at=timestamp_type,
        paid="int",
        place=record("Place", city="string"),
        either=["int", "string"],
    )
    new_schema = record("Row", paid=decimal_type, place="string")
    deliver(
        REGISTRY_SCHEMAS,
        (1, SUBJECT, 1, json.dumps(old_schema)),
        (2, SUBJECT, 2, json.dumps(new_schema)),
    )
    timestamp_overflow = b"\x01\x02\xfe" + b"\xff" * 8 + b"\x01\x06\x02a\x00\x08"
    decimal_overflow = b"\x02\x02\x7f\x02b"
    for offset, bodies in {
        0: [b"\x01\x02\x04\x06\x02a\x00\x08", timestamp_overflow],
        2: [b"\x02\x02\x0f\x02b"],
    }.items():
        deliver(
            BROKER_RECORDS,
            *make_broker_records(offset, *(b"\0\0\0\0" + body for body in bodies)),
        )
        streams.registry_landing(spark, source, target_dir=target)
    deliver(BROKER_RECORDS, *make_broker_records(3, b"\0\0\0\0" + decimal_overflow))
    assert (
        streams.registry_landing(spark, source, target_dir=target)
        .where("status = 'corrupt'")
        .count()
        == 2
    )
    assert collect_rows(
        read_table(spark, target, PAYMENT_TOPIC).where("status = 'decoded'"),
        "record_value.*",
    ) == [
        (
            date(1970, 1, 2),
            datetime(1970, 1, 1, microsecond=2000),
            3,
            '{"city":"a"}',
            "4",
        ),
        (None, None, Decimal("1.5"), "b", None),
    ]


@pytest.mark.parametrize(
    ("one", "other", "expected"),
    [
        ("int", "bigint", "bigint"),
        ("float", "int", "double"),
        ("bigint", "double", "string"),
        ("decimal(9,2)", "decimal(5,4)", "decimal(11,4)"),
        (
            "struct<a array<int>, b int>",
            "struct<c date, a array<bigint>>",
            "struct<a array<bigint>, b int, c date>",
        ),
    ],
)
def test_type_widening_is_lossless(spark, one, other, expected):
    assert widened(DataType.fromDDL(one), DataType.fromDDL(other)) == DataType.fromDDL(
        expected
    )


def is_avro_compatible(spark, reader: str, writer: str) -> bool:
    avro = spark._jvm.org.apache.avro
    schemas = (avro.Schema.Parser().parse(text) for text in (reader, writer))
    return (
        avro.SchemaCompatibility.checkReaderWriterCompatibility(*schemas)
        .getType()
        .name()
        == "COMPATIBLE"
    )


def test_compatibility_matches_apache_avro(spark):
    def make_enum(*symbols, **attributes):
        return {"type": "enum", "name": "E", "symbols": symbols, **attributes}

    schemas = [
        "null",
        "int",
        "long",
        "float",
        "string",
        "bytes",
        ["null", "int"],
        ["long", "string", "null"],
    ]
    schemas += [
        make_enum("A"),
        make_enum("A", "B"),
        make_enum("C", default="C"),
        record("R", next=optional("R")),
    ]
    schemas += [{"type": "fixed", "name": "F", "size": size} for size in (1, 2)]
    schemas += [
        {"type": "array", "items": "int"},
        {"type": "array", "items": "long"},
        {"type": "map", "values": "int"},
    ]
    schemas += [
        record("R", a="int"),
        ["null", record("R", a="long", b=optional("int"))],
        record("S", a="int"),
    ]
    renamed = {**record("S", c=("int", {"aliases": ["a"]})), "aliases": ["R"]}
    schemas += [renamed, {**renamed, "namespace": "other"}]
    parsed = {text: parse_schema(spark, text) for text in map(json.dumps, schemas)}
    for reader, writer in product(parsed, parsed):
        assert (
            not find_compatibility_errors(parsed[reader], parsed[writer])
        ) == is_avro_compatible(spark, reader, writer)
    assert (
        to_spark_type(parsed[json.dumps(schemas[11])]).simpleString()
        == "struct<next:string>"
    )


def test_sample_schema_compatibility_matches_apache_avro(spark, data_dir):
    schemas = read_registry(spark, data_dir)
    expected = []
    messages = (
        BROKER_RECORDS.read(spark, data_dir)
        .dropna(subset="record_value")
        .distinct()
        .collect()
    )
    header_counts = Counter(
        (f"{message.topic}-value", bytes(message.record_value[:5]))
        for message in messages
    )
    for current in schemas:
        counts = {
            schema: header_counts[current.subject, schema.schema_id.to_bytes(5)]
            for schema in schemas
            if schema[0] == current.subject
        }
        compatibility = [None] * 3
        if previous := max(
            (schema for schema in counts if schema < current), default=None
        ):
            texts = current.text, previous.text
            compatibility = (
                previous.schema_id,
                is_avro_compatible(spark, *texts),
                is_avro_compatible(spark, *texts[::-1]),
            )
        unreadable_count = sum(
            count
            for schema, count in counts.items()
            if not is_avro_compatible(spark, current.text, schema.text)
        )
        expected.append(
            (
                current.schema_id,
                current.subject,
                current.version,
                *compatibility,
                counts[current],
                unreadable_count,
            )
        )
    assert_same_rows(
        contracts.schema_compatibility(spark, data_dir).drop("detail").collect(),
        expected,
    )


def test_proposed_schema_is_checked_before_registration_and_invalid_schema_is_incompatible(
    spark, deliver, source
):
    deliver(REGISTRY_SCHEMAS, SCHEMA_V1)
    deliver(
        BROKER_RECORDS,
        *make_broker_records(0, V1_PAYLOAD, V1_PAYLOAD, V2_PAYLOAD),
        *make_broker_records(0, V1_PAYLOAD),
        *make_broker_records(0, V1_PAYLOAD, topic="other"),
    )
    (proposal,) = contracts.proposed_schema(
        spark, source, SUBJECT, envelope(amount="long", id="string")
    ).collect()
    assert (
        proposal[2:-1] == (2, 1, True, False, 0, 0)
        and "after.amount: long cannot be read as int" in proposal.detail
    )
    (proposal,) = contracts.proposed_schema(
        spark, source, SUBJECT, SCHEMA_V2[3]
    ).collect()
    assert (
        proposal.unreadable_messages == 2
        and "not backward, at after.token: is not written" in proposal.detail
    )
    deliver(REGISTRY_SCHEMAS, (258, SUBJECT, 1, '{"type": "record"}'))
    assert [
        row[3:-1] for row in collect_rows(contracts.schema_compatibility(spark, source))
    ] == [
        (None, None, None, 2, 1),
        (1, False, False, 1, 3),
    ]
