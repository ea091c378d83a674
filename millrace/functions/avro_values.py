"""Decode Confluent wire format Avro in the JVM: a zero magic byte, a 4-byte schema id, then one datum.

``from_avro`` requires a separately installed connector, supports only one schema, and accepts trailing bytes after a
datum. This module uses ``FramedAvro.java``, a thin adapter around Apache Avro's reader, instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from millrace.functions import jvm
from millrace.functions.sql_text import identifier

ADAPTER = "FramedAvro"


def extract_schema_id(col_name: str) -> Column:
    """Extract the signed schema id from a binary value's header, or null if the header is missing or invalid."""
    value = identifier(col_name)
    schema_id = f"shiftright(shiftleft(bigint(conv(hex(substr({value}, 2, 4)), 16, 10)), 32), 32)"
    return F.expr(
        f"IF(length({value}) >= 5 AND substr({value}, 1, 1) = X'00', {schema_id}, NULL)"
    )


def decoded(
    spark: SparkSession,
    value: Column,
    schemas: Mapping[int, str],
    target_type: DataType,
) -> Column:
    """Decode a value with its writer schema into a struct with a ``datum`` field of ``target_type``.

    ``target_type`` must be wide enough for all ``schemas``. The struct is null unless the value is exactly one datum.
    """
    setup_calls = ("setType", target_type.json()), *(
        ("addSchema", *schema) for schema in schemas.items()
    )
    return F.call_function(
        jvm.register(
            spark, ADAPTER, StructType().add("datum", target_type), *setup_calls
        ),
        value,
    )
