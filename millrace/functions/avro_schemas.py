"""Convert Avro schemas to Spark types and check reader/writer schema compatibility."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from millrace.functions.widening import MAX_DECIMAL_PRECISION, widened

# Avro-to-Spark type mappings, and the type promotions allowed by the Avro specification.
_PRIMITIVE_TYPES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "fixed": BinaryType(),
}
_LOGICAL_TYPES = {
    ("int", "date"): DateType(),
    ("long", "timestamp-millis"): TimestampType(),
    ("long", "timestamp-micros"): TimestampType(),
    ("long", "local-timestamp-millis"): TimestampNTZType(),
    ("long", "local-timestamp-micros"): TimestampNTZType(),
}
_PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}
_NAMED_TYPES = ("record", "enum", "fixed")


@dataclass(eq=False)
class AvroType:
    """An Avro type and its JSON attributes. ``inner`` holds its field, branch or item types and may be recursive."""

    kind: str
    spec: dict
    inner: list[AvroType] = field(default_factory=list, repr=False)
    full_names: tuple[str, ...] = ()

    @property
    def digits(self) -> tuple[int, int] | None:
        """The precision and scale, or ``None`` if this is not a valid decimal type."""
        precision = self.spec.get("precision")
        scale = self.spec.get("scale", 0)
        is_decimal = (
            self.kind in ("bytes", "fixed")
            and self.spec.get("logicalType") == "decimal"
        )
        is_valid = (
            isinstance(precision, int)
            and isinstance(scale, int)
            and 0 <= scale <= precision != 0
        )
        return (precision, scale) if is_decimal and is_valid else None

    def __str__(self) -> str:
        if self.kind == "union":
            return " or ".join(map(str, self.inner))
        details = (
            self.spec[name]
            for name in ("name", "size")
            if self.kind in _NAMED_TYPES and name in self.spec
        )
        return (
            f"decimal{self.digits}"
            if self.digits
            else " ".join(map(str, (self.kind, *details)))
        )


def parse_schema(spark: SparkSession, schema_json: str) -> AvroType | None:
    """Parse a schema and resolve its named types. Return ``None`` if Apache Avro rejects it."""
    try:
        normalised = (
            spark._jvm.org.apache.avro.Schema.Parser().parse(schema_json).toString()
        )
    except (Py4JJavaError, PySparkException):
        return None
    return _resolve_type(json.loads(normalised), "", {})


def to_spark_type(avro: AvroType, ancestors: tuple[AvroType, ...] = ()) -> DataType:
    """Convert an Avro type to a Spark type. Enums, incompatible unions and recursive references map to strings."""
    if avro in ancestors:
        return StringType()
    child_types = [
        to_spark_type(child, (*ancestors, avro))
        for child in avro.inner
        if avro.kind != "union" or child.kind != "null"
    ]
    if avro.kind == "union" and child_types:
        return reduce(widened, child_types)
    if avro.kind == "record" and child_types:
        field_names = (field_spec["name"] for field_spec in avro.spec["fields"])
        return StructType(list(map(StructField, field_names, child_types)))
    if avro.kind in ("array", "map"):
        return (
            ArrayType(*child_types)
            if avro.kind == "array"
            else MapType(StringType(), *child_types)
        )
    if avro.digits:
        return (
            DecimalType(*avro.digits)
            if avro.digits[0] <= MAX_DECIMAL_PRECISION
            else StringType()
        )
    logical_type_key = avro.kind, str(avro.spec.get("logicalType"))
    return _LOGICAL_TYPES.get(
        logical_type_key, _PRIMITIVE_TYPES.get(avro.kind, StringType())
    )


def find_compatibility_errors(
    reader: AvroType | None, writer: AvroType | None
) -> list[str]:
    """Return schema resolution errors with their paths, or an empty list if ``reader`` can read all ``writer`` data.

    Avro's built-in check is not specific enough: for any row schema change, it reports only a missing union branch.
    """
    if reader is None or writer is None:
        return [f"the {'reader' if reader is None else 'writer'}'s schema is invalid"]
    return [
        f"{'.'.join(path) or 'the value'}: {message}"
        for path, message in _iter_resolution_errors(reader, writer, (), ())
    ]


def _resolve_type(
    spec: str | list | dict, namespace: str, named_types: dict[str, AvroType]
) -> AvroType:
    if isinstance(spec, str):
        return (
            named_types.get(f"{namespace}.{spec}")
            or named_types.get(spec)
            or AvroType(spec, {})
        )
    if isinstance(spec, list):
        return AvroType(
            "union",
            {},
            [_resolve_type(branch, namespace, named_types) for branch in spec],
        )
    resolved = AvroType(spec["type"].replace("error", "record"), spec)
    if resolved.kind in _NAMED_TYPES:
        namespace = spec.get("namespace", namespace)
        resolved.full_names = tuple(
            (name if "." in name else f"{namespace}.{name}").lstrip(".")
            for name in _get_name_and_aliases(spec)
        )
        named_types[resolved.full_names[0]] = resolved
    if resolved.kind == "record":
        resolved.inner += (
            _resolve_type(field_spec["type"], namespace, named_types)
            for field_spec in spec["fields"]
        )
    elif resolved.kind in ("array", "map"):
        resolved.inner.append(
            _resolve_type(
                spec["items" if resolved.kind == "array" else "values"],
                namespace,
                named_types,
            )
        )
    return resolved


def _iter_resolution_errors(
    reader: AvroType, writer: AvroType, path: tuple[str, ...], ancestors: tuple
) -> Iterator[tuple[tuple, str]]:
    if (reader, writer) in ancestors:
        return
    ancestors = (*ancestors, (reader, writer))
    if writer.kind == "union":
        for branch in writer.inner:
            yield from _iter_resolution_errors(reader, branch, path, ancestors)
        return
    matches = [
        branch
        for branch in (reader.inner if reader.kind == "union" else [reader])
        if _match(branch, writer)
    ]
    if matches:
        yield from min(
            (
                list(_iter_nested_errors(branch, writer, path, ancestors))
                for branch in matches
            ),
            key=len,
        )
    else:
        yield path, f"{writer} cannot be read as {reader}"


def _iter_nested_errors(
    reader: AvroType, writer: AvroType, path: tuple, ancestors: tuple
) -> Iterator[tuple[tuple, str]]:
    if reader.kind == "record":
        writer_fields = dict(
            zip(
                (field_spec["name"] for field_spec in writer.spec["fields"]),
                writer.inner,
                strict=True,
            )
        )
        for field_spec, reader_type in zip(
            reader.spec["fields"], reader.inner, strict=True
        ):
            if writer_types := [
                writer_fields[name]
                for name in _get_name_and_aliases(field_spec)
                if name in writer_fields
            ]:
                yield from _iter_resolution_errors(
                    reader_type, writer_types[0], (*path, field_spec["name"]), ancestors
                )
            elif "default" not in field_spec:
                yield (*path, field_spec["name"]), "is not written and has no default"
    elif reader.kind == "enum" and "default" not in reader.spec:
        if missing_symbols := [
            symbol
            for symbol in writer.spec["symbols"]
            if symbol not in reader.spec["symbols"]
        ]:
            yield path, f"has no symbol {', '.join(missing_symbols)}"
    elif reader.kind in ("array", "map"):
        yield from _iter_resolution_errors(
            *reader.inner, *writer.inner, path, ancestors
        )


def _match(reader: AvroType, writer: AvroType) -> bool:
    """Return whether the reader and writer types are compatible, ignoring nested types."""
    if reader.kind != writer.kind:
        return reader.kind in _PROMOTIONS.get(writer.kind, ())
    is_renamed = (
        reader.kind in _NAMED_TYPES and writer.spec["name"] != reader.spec["name"]
    )
    if is_renamed and writer.full_names[0] not in reader.full_names:
        return False
    if reader.kind == "fixed" and reader.spec["size"] != writer.spec["size"]:
        return False
    return not reader.digits or not writer.digits or reader.digits == writer.digits


def _get_name_and_aliases(spec: dict) -> list[str]:
    return [spec["name"], *spec.get("aliases", ())]
