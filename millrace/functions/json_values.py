"""Strict JSON parsing: values of the wrong type become null instead of being coerced.

``from_json`` is fast, but coerces the number 5 to the string "5" and ignores text after the closing brace. Variants
preserve each value's original type but are ten times as expensive, so they are only a fallback for records that may
be malformed or mistyped. With either parser, the last value of a duplicate key is used.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from millrace.functions import jvm
from millrace.functions.sql_text import identifier, literal

# The key is random so that input messages cannot forge it.
_SENTINEL = f"seal{secrets.token_hex(8)}"
# Only objects can be cast to a struct, and the cast is much cheaper than inferring the object's schema.
_ANY_OBJECT = "struct<_: boolean>"
_UNICODE_ESCAPE_PREFIX = "\\u00"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def _with_strict_struct(
    df: DataFrame, json_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Add the struct ``output_col``, null unless the input is exactly one JSON object that ``from_json`` can parse."""
    element_schema = StructType(list(schema)).add(_SENTINEL, "boolean")
    wrapper_schema = (
        StructType().add(_SENTINEL, ArrayType(element_schema)).add("error", "string")
    )
    parsed = F.from_json(
        _wrap_with_sentinel(json_col), wrapper_schema, _STRICT_JSON_OPTIONS
    )
    validated = F.expr(
        f"IF(_read.error IS NULL AND get(_read.{_SENTINEL}, 1).{_SENTINEL}, _read.{_SENTINEL}[0], NULL)"
    )
    parsed_df = df.withColumn("_read", parsed).withColumn(output_col, validated)
    return parsed_df.withColumn(
        output_col, F.col(output_col).dropFields(_SENTINEL)
    ).drop("_read")


def with_typed_object(
    df: DataFrame, json_col: str, schema: StructType, output_col: str, variant: str
) -> DataFrame:
    """Add the struct ``output_col``, null unless the input is exactly one JSON object. Unknown fields are dropped.

    Also adds the column named by ``variant``, which holds the original object whenever a field may be mistyped.
    """
    needs_fallback = F.expr(
        f"_clean IS NULL OR {_may_be_coerced(identifier(json_col), schema)}"
    )
    # Spark interprets lambdas, which keeps this long, rarely used branch from making the generated code too large
    # to compile.
    fallback_expr = f"transform(array({variant}), sent -> {_extract_typed_value('sent', schema)})[0]"
    parsed_df = _with_strict_struct(df, json_col, schema, "_clean").withColumn(
        "_doubtful", needs_fallback
    )
    variant_df = _with_strict_variant(
        parsed_df, json_col, variant, where=F.col("_doubtful")
    )
    return variant_df.withColumn(
        output_col, F.expr(f"IF(_doubtful, {fallback_expr}, _clean)")
    ).drop("_clean", "_doubtful")


def _with_strict_variant(
    df: DataFrame, json_col: str, output_col: str, where: Column
) -> DataFrame:
    """Add the variant ``output_col``, null unless ``where`` is true and the input is exactly one JSON object.

    As a side effect, duplicate variant keys stay enabled for the whole session, because Spark reads that setting only
    at execution time. Streaming queries inherit it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    is_valid = (
        f"try_variant_get(_exact, '$.{_SENTINEL}[1].{_SENTINEL}', 'boolean') "
        f"AND try_variant_get(_exact, '$.{_SENTINEL}[0]', '{_ANY_OBJECT}') IS NOT NULL"
    )
    parsed_df = df.withColumn(
        "_exact", F.when(where, F.try_parse_json(_wrap_with_sentinel(json_col)))
    )
    return parsed_df.withColumn(
        output_col,
        F.expr(f"IF({is_valid}, variant_get(_exact, '$.{_SENTINEL}[0]'), NULL)"),
    ).drop("_exact")


def extract_object_as_map(spark: SparkSession, json_col: Column, key: str) -> Column:
    """Extract the JSON object under ``key`` as a map, with strings unquoted and other values as compact JSON.

    Numbers keep their original representation, whereas Spark's parsers would round-trip them through a double. The
    last value of a duplicate key is used at every nesting level.
    """
    return F.call_function(
        jvm.register(spark, "JsonCells", DataType.fromDDL("map<string, string>")),
        json_col,
        F.lit(key),
    )


def is_missing_or_null(variant: str, path: Sequence[str]) -> str:
    """Return a SQL predicate that checks whether the value at ``path`` is missing or JSON null."""
    return f"coalesce(schema_of_variant(variant_get({variant}, {_json_path(path)})) = 'VOID', true)"


def json_type(variant: str) -> str:
    """Return a SQL expression for a variant's JSON type name: string, number, boolean, null, object or array."""
    return f"""
        CASE substring_index(schema_of_variant({variant}), '<', 1)
            WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
        END"""


def to_json_type(data_type: DataType) -> str:
    """Return the name of the JSON type that represents a Spark type."""
    if isinstance(data_type, (IntegralType, FractionalType)):
        return "number"
    json_types = {
        "boolean": "boolean",
        "struct": "object",
        "map": "object",
        "array": "array",
    }
    return json_types.get(data_type.typeName(), "string")


def _wrap_with_sentinel(json_col: str) -> Column:
    """Wrap the JSON text in an array, followed by a sentinel element, to detect trailing content.

    Parsers stop after the first value. Once wrapped, trailing content either shifts the sentinel or breaks parsing.
    """
    return F.concat(
        F.lit(f'{{"{_SENTINEL}":['),
        F.expr(identifier(json_col)),
        F.lit(f',{{"{_SENTINEL}":true}}]}}'),
    )


def _may_be_coerced(json_expr: str, schema: StructType) -> str:
    """Return a SQL predicate that flags records in which a string field may hold a non-string, non-null value.

    It matches a colon that precedes such a value and follows either a string field's key or whitespace, which could
    hide the key. Unicode-escaped ASCII is also flagged, since it could encode the key. False positives are possible,
    but false negatives are not.
    """
    field_names = sorted(set(_iter_string_fields(schema)))
    if not all(re.fullmatch(r"\w+", name, re.ASCII) for name in field_names):
        return "true"
    key_lookbehinds = "".join(f'|(?<="{name}":)' for name in field_names)
    colon_pattern = literal(rf':(?=\s*+[^"n])(?:(?<=\s:){key_lookbehinds})')
    has_ascii_escape = f"contains({json_expr}, {literal(_UNICODE_ESCAPE_PREFIX)}) AND {json_expr} RLIKE {literal(re.escape(_UNICODE_ESCAPE_PREFIX) + '[2-7]')}"
    return f"({json_expr} RLIKE {colon_pattern} OR {has_ascii_escape})"


def _iter_string_fields(schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_string_fields(field.dataType)
        elif isinstance(field.dataType, StringType):
            yield field.name


def _extract_typed_value(
    variant: str, data_type: DataType, path: Sequence[str] = ()
) -> str:
    """Return SQL that extracts the value at ``path`` as ``data_type``. A type mismatch nulls only that field."""
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"{literal(field.name)}, {_extract_typed_value(variant, field.dataType, [*path, field.name])}"
            for field in data_type
        )
        return f"IF({_is_object(variant, path)}, named_struct({fields}), NULL)"
    actual_type = f"schema_of_variant(variant_get({variant}, {_json_path(path)}))"
    value = f"try_variant_get({variant}, {_json_path(path)}, {literal(data_type.simpleString())})"
    if isinstance(data_type, FractionalType):
        return f"IF({actual_type} RLIKE '^(BIGINT|DOUBLE|DECIMAL)', {value}, NULL)"
    for type_class, expected_type in (
        (IntegralType, "BIGINT"),
        (StringType, "STRING"),
        (BooleanType, "BOOLEAN"),
    ):
        if isinstance(data_type, type_class):
            return f"IF({actual_type} = '{expected_type}', {value}, NULL)"
    return value


def _is_object(variant: str, path: Sequence[str]) -> str:
    return (
        f"(try_variant_get({variant}, {_json_path(path)}, '{_ANY_OBJECT}') IS NOT NULL)"
    )


def _json_path(path: Sequence[str]) -> str:
    return literal("$" + "".join(f'["{name}"]' for name in path))
