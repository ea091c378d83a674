"""Fuzz the JSON and cell parsing expressions against Python references using randomly mutated strings."""

from __future__ import annotations

import json
import random
import re
from datetime import UTC, datetime

from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from millrace.functions import cells
from millrace.functions.json_values import with_typed_object
from tests.odd_tables import CELLS

SCHEMA = "after struct<id string, amount int>, lsn bigint, op string"
MESSAGES = [
    '{"after":{"id":"p\\u00e9","amount":2147483647,"new":[1,{"a":null}]},"lsn":9223372036854775807,"op":"c"}',
    '{ "op" : "u", "x" : -1.5e3,\n"after" : { "amount" : -10, "id" : "12" }, "lsn" : null }',
    '{"after":{"id":12,"amount":"12"},"lsn":1.0,"op":["c"],"y":true}',
    '{"after":[{"id":"p"}],"lsn":{"op":"d"},"op":"null"}',
]


def mutate_texts(texts: list[str], alphabet: str, count: int) -> list[str]:
    """Sample `count` strings and insert, delete or replace up to two characters in each."""
    rng, results = random.Random(0), []
    for text in rng.choices(texts, k=count):
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", rng.choice(alphabet)])
                + text[index + rng.randrange(2) :]
            )
        results.append(text)
    return results


def typed(value: object, data_type: DataType) -> object:
    if isinstance(data_type, StructType):
        if not isinstance(value, dict):
            return None
        return tuple(
            typed(value.get(field.name), field.dataType) for field in data_type
        )
    if data_type.typeName() == "string":
        return value if isinstance(value, str) else None
    limit = 2**31 if data_type.typeName() == "integer" else 2**63
    return value if type(value) is int and -limit <= value < limit else None


def reference_timestamp(text: str) -> datetime | None:
    time_pattern = r"([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?"
    tz_pattern = r"Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00"
    if re.fullmatch(r"\d\d/\d\d/\d{4}", text, re.ASCII):
        text = f"{text[6:]}/{text[:5]}"
    if not re.fullmatch(
        rf"\d{{4}}(-\d\d-\d\d( {time_pattern}|T{time_pattern}({tz_pattern})?)?|/\d\d/\d\d( {time_pattern})?)",
        text,
        re.ASCII,
    ):
        return None
    try:
        parsed = datetime.fromisoformat(text.replace("/", "-"))
    except ValueError:
        return None
    if parsed.toordinal() == 1:
        return None
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def reference_cell_type(text: str) -> str:
    def matches(pattern: str) -> bool:
        return re.fullmatch(pattern, text, re.ASCII | re.IGNORECASE) is not None

    uuid_pattern = "-".join(f"[0-9a-f]{{{size}}}" for size in (8, 4, 4, 4, 12))
    int_value = int(text) if matches(r"[+-]?\d+") else 2**64
    type_checks = {
        "NULL": not text,
        "TIME": matches(r"([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?"),
        "TIMESTAMPZ": reference_timestamp(text) and re.search("[Z+-]", text[10:]),
        "TIMESTAMP": reference_timestamp(text) and len(text) > 10,
        "DATE": reference_timestamp(text),
        "INT": -(2**31) <= int_value < 2**31,
        "BIGINT": -(2**63) <= int_value < 2**63,
        "FLOAT": matches(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?"),
        "BOOLEAN": text in ("true", "false"),
        "UUID": matches(
            rf"[0-9a-f]{{32}}|{uuid_pattern}|\{{{uuid_pattern}\}}|urn:uuid:{uuid_pattern}"
        ),
        "VARCHAR(255)": len(text) <= 255,
        "TEXT": True,
    }
    return next(name for name, is_match in type_checks.items() if is_match)


def test_typed_json_matches_strict_parser(frame):
    schema = StructType.fromDDL(SCHEMA)
    texts = mutate_texts(MESSAGES, '""{}[]::,,\\ \n\t\0\f\'/-+.e019\ufeffé', 20_000) + [
        '{"a":' * 5000
    ]
    parsed_df = with_typed_object(
        frame([(text,) for text in texts], "text string"),
        "text",
        schema,
        "value",
        "sent",
    )
    for text, value in parsed_df.drop("sent").collect():
        try:
            expected = typed(json.loads(text), schema)
        except (ValueError, RecursionError):
            expected = None
        assert value == expected, text


def test_cell_types_and_timestamps_match_python_reference(frame):
    seed_cells = [
        cell for cell in CELLS if cell is not None and not cell.startswith("9999-")
    ]
    df = frame(
        [
            (text,)
            for text in mutate_texts(seed_cells, "0123456789--//::..+ TZeE\n٤", 20_000)
        ],
        "text string",
    )
    timestamp_col = F.date_format(
        F.expr(cells.parse_utc_timestamp("text")), "yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    for text, actual_type, actual_timestamp in df.select(
        "text", F.expr(cells.infer_cell_type("text")), timestamp_col
    ).collect():
        assert actual_type == reference_cell_type(text), text
        assert (
            actual_timestamp and datetime.fromisoformat(actual_timestamp)
        ) == reference_timestamp(text), text


def test_cell_casts_to_its_inferred_type(frame):
    texts = mutate_texts([cell for cell in CELLS if cell], "0123456789-/:.+ TZe", 5_000)
    cell_types = {reference_cell_type(text) for text in texts} - {"NULL"}
    cast_failed = " OR ".join(
        f"(class = '{name}' AND {cells.cast_cell('text', name)} IS NULL)"
        for name in cell_types
    )
    assert (
        frame(
            [(text, reference_cell_type(text)) for text in texts],
            "text string, class string",
        )
        .where(cast_failed)
        .collect()
        == []
    )
