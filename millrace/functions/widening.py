"""Type widening and casting for schema evolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions.sql_text import quote

MAX_DECIMAL_PRECISION = 38

_NESTED_TYPES = (StructType, ArrayType, MapType)
_DECIMAL_EQUIVALENTS = {
    IntegerType(): DecimalType(10, 0),
    LongType(): DecimalType(19, 0),
}
# Maps each target type to the source types it can represent losslessly.
_COMPATIBLE_SOURCE_TYPES = {
    LongType(): {IntegerType(), LongType()},
    DoubleType(): {IntegerType(), FloatType(), DoubleType()},
    BinaryType(): {StringType(), BinaryType()},
}


def widened(one: DataType, other: DataType) -> DataType:
    """Return a lossless common type. Struct fields are matched by name; incompatible types fall back to string."""
    if one == other or other == NullType():
        return one
    if one == NullType():
        return other
    if isinstance(one, StructType) and isinstance(other, StructType):
        field_types = {field.name: field.dataType for field in one}
        field_types |= {
            field.name: widened(field_types.get(field.name, NullType()), field.dataType)
            for field in other
        }
        return StructType([StructField(*field) for field in field_types.items()])
    if isinstance(one, ArrayType) and isinstance(other, ArrayType):
        return ArrayType(widened(one.elementType, other.elementType))
    if isinstance(one, MapType) and isinstance(other, MapType):
        return MapType(one.keyType, widened(one.valueType, other.valueType))
    for target_type, source_types in _COMPATIBLE_SOURCE_TYPES.items():
        if {one, other} <= source_types:
            return target_type
    promoted = [_DECIMAL_EQUIVALENTS.get(t, t) for t in (one, other)]
    if all(isinstance(t, DecimalType) for t in promoted):
        int_digits = max(t.precision - t.scale for t in promoted)
        scale = max(t.scale for t in promoted)
        if int_digits + scale <= MAX_DECIMAL_PRECISION:
            return DecimalType(int_digits + scale, scale)
    return StringType()


def can_scan_as(source: DataType, target: DataType) -> bool:
    """Return whether Spark's Parquet reader can read values stored as ``source`` directly as ``target``."""
    if isinstance(source, StructType) and isinstance(target, StructType):
        common_fields = set(source.names).intersection(target.names)
        return all(
            can_scan_as(source[name].dataType, target[name].dataType)
            for name in common_fields
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return can_scan_as(source.elementType, target.elementType)
    if isinstance(source, MapType) and isinstance(target, MapType):
        return can_scan_as(source.valueType, target.valueType)
    if isinstance(source, (IntegerType, DecimalType)) and isinstance(
        target, DecimalType
    ):
        return widened(source, target) == target
    return source == target or source in _COMPATIBLE_SOURCE_TYPES.get(target, ())


def cast_by_name(value: Column, source: DataType, target: DataType) -> Column:
    """Cast a value to ``target``, matching struct fields by name. Missing fields and failed casts become null.

    When cast to string, nested values are serialised as JSON and binary values are hex-encoded.
    """
    if source == target:
        return value
    if isinstance(source, StructType) and isinstance(target, StructType):
        fields = (_cast_field(value[field.name], source, field) for field in target)
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return F.transform(
            value,
            lambda item: cast_by_name(item, source.elementType, target.elementType),
        )
    if isinstance(source, MapType) and isinstance(target, MapType):
        return F.transform_values(
            value,
            lambda _, item: cast_by_name(item, source.valueType, target.valueType),
        )
    if isinstance(source, _NESTED_TYPES) and target == StringType():
        return F.to_json(value, {"ignoreNullFields": "false"})
    if source == BinaryType() and target == StringType():
        return F.lower(F.hex(value))
    if target == BinaryType():
        return cast_by_name(value, source, StringType()).cast(target)
    return (
        F.lit(None)
        if isinstance(source, _NESTED_TYPES) or isinstance(target, _NESTED_TYPES)
        else value
    ).try_cast(target)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, casting each with ``cast_by_name``. Missing columns are null."""
    return df.select(
        *(_cast_field(F.col(quote(field.name)), df.schema, field) for field in schema)
    )


def _cast_field(value: Column, source: StructType, field: StructField) -> Column:
    if field.name not in source.names:
        return F.lit(None).cast(field.dataType).alias(field.name)
    return cast_by_name(value, source[field.name].dataType, field.dataType).alias(
        field.name
    )
