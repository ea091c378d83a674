"""A pure-Python reference decoder for Avro binary encoding, and schema helpers for testing the library."""

from __future__ import annotations

import struct
from decimal import Decimal
from io import BytesIO


def record(name: str, /, **fields: object) -> dict:
    """Build a record schema. Each field is given as a type or a ``(type, attributes)`` tuple."""
    field_specs = {
        key: value if isinstance(value, tuple) else (value, {})
        for key, value in fields.items()
    }
    avro_fields = [
        {"name": key, "type": avro_type, **attrs}
        for key, (avro_type, attrs) in field_specs.items()
    ]
    return {"type": "record", "name": name, "fields": avro_fields}


def optional(avro_type: object) -> tuple:
    return ["null", avro_type], {"default": None}


def decode(schema: dict, payload: bytes) -> dict:
    """Decode exactly one datum. Raise ``ValueError`` if ``payload`` is truncated, malformed or has trailing bytes."""
    stream = BytesIO(payload)
    named_types = dict(_iter_definitions(schema))

    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(payload) - stream.tell():
            raise ValueError("cut off")
        return stream.read(size)

    def read_long() -> int:
        value, shift = 0, 0
        while (byte := read_bytes(1)[0]) & 128:
            value = value | (byte & 127) << shift
            shift = shift + 7
        value |= byte << shift
        return value >> 1 ^ -(value & 1)

    def read_choice(options: list):
        if not 0 <= (index := read_long()) < len(options):
            raise ValueError("no such branch")
        return options[index]

    def iter_block_items():
        while count := read_long():
            if count < 0:
                read_long()
            yield from range(abs(count))

    def read_datum(spec):
        if isinstance(spec, list):
            return read_datum(read_choice(spec))
        spec = named_types.get(spec, {"type": spec}) if isinstance(spec, str) else spec
        value = {
            "null": lambda: None,
            "boolean": lambda: read_bytes(1) == b"\1",
            "int": read_long,
            "long": read_long,
            "double": lambda: struct.unpack("<d", read_bytes(8))[0],
            "bytes": lambda: read_bytes(read_long()),
            "string": lambda: read_bytes(read_long()).decode(),
            "fixed": lambda: read_bytes(spec["size"]),
            "enum": lambda: read_choice(spec["symbols"]),
            "array": lambda: [read_datum(spec["items"]) for _ in iter_block_items()],
            "map": lambda: {
                read_datum("string"): read_datum(spec["values"])
                for _ in iter_block_items()
            },
            "record": lambda: {
                field["name"]: read_datum(field["type"]) for field in spec["fields"]
            },
        }[spec["type"]]()
        return (
            Decimal(int.from_bytes(value, signed=True)).scaleb(-spec["scale"])
            if "scale" in spec
            else value
        )

    datum = read_datum(schema)
    if stream.read():
        raise ValueError("spare bytes")
    return datum


def _iter_definitions(spec):
    if isinstance(spec, dict) and spec.get("type") in ("record", "enum", "fixed"):
        yield spec["name"], spec
    for child in (
        spec.values()
        if isinstance(spec, dict)
        else spec if isinstance(spec, list) else ()
    ):
        yield from _iter_definitions(child)
