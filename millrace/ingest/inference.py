"""Column type inference for untyped tables, based on a full scan of the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from millrace.functions import cells
from millrace.functions.cells import (
    BIGINT,
    BOOLEAN,
    DATE,
    FLOAT,
    INT,
    TIME,
    TIMESTAMP,
    TIMESTAMPZ,
    UUID,
)
from millrace.functions.sql_text import matches_pattern
from millrace.operators.frames import melt, repartition_if_small, pad_missing_columns

# Candidate column types in order of preference, each mapped to the cell types it can represent.
COMPATIBLE_CELL_TYPES = {
    TIME: (TIME,),
    TIMESTAMPZ: (TIMESTAMPZ,),
    DATE: (DATE,),
    TIMESTAMP: (TIMESTAMP, DATE),
    INT: (INT,),
    BIGINT: (BIGINT, INT),
    FLOAT: (FLOAT, BIGINT, INT),
    BOOLEAN: (BOOLEAN,),
    UUID: (UUID,),
}
MAX_DECIMAL_DIGITS = 38


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns in ``df``."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def count_cell_types(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count (``cells``) and maximum length (``longest``) of ``value`` by ``keys`` and ``cell_type``."""
    return df.groupBy(
        *keys, F.expr(cells.infer_cell_type("value")).alias("cell_type")
    ).agg(F.count("*").alias("cells"), F.max(F.length("value")).alias("longest"))


def choose_types(
    type_counts: DataFrame, keys: Sequence[str], thresholds: Sequence[int] = (100,)
) -> DataFrame:
    """Choose the first type that covers at least ``threshold`` percent of each group's non-empty cells.

    Takes the output of ``count_cell_types`` and falls back to a text type. Also returns the counts of all cells
    (``cells``), non-empty cells (``filled``) and non-empty cells that do not match the chosen type (``misfits``).
    """

    def count_where(condition: str) -> str:
        return f"coalesce(sum(cells) FILTER (WHERE {condition}), 0)"

    candidates = ", ".join(
        f"struct('{name}' AS name, {count_where('cell_type IN (' + ', '.join(map(repr, cell_types)) + ')')} AS covered)"
        for name, cell_types in COMPATIBLE_CELL_TYPES.items()
    )
    totals = type_counts.groupBy(*keys).agg(
        F.expr(f"{count_where('true')} AS cells"),
        F.expr(f"{count_where(f'cell_type != {cells.NULL!r}')} AS filled"),
        F.expr(
            f"IF(max(longest) > {cells.VARCHAR_LENGTH}, '{cells.TEXT}', '{cells.VARCHAR}') AS text_type"
        ),
        F.expr(f"array({candidates}) AS options"),
    )
    best_candidate = "get(filter(options, option -> filled > 0 AND option.covered * 100 >= threshold * filled), 0)"
    return (
        totals.withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .withColumn("best", F.expr(best_candidate))
        .selectExpr(
            *keys,
            "threshold",
            "coalesce(best.name, text_type) AS column_type",
            "cells",
            "filled",
            "coalesce(filled - best.covered, 0) AS misfits",
        )
    )


def profile_types(df: DataFrame) -> DataFrame:
    """Return the count (``cells``) and ``percent`` of rows for each ``cell_type`` found in each string column."""
    percent = (
        100 * F.col("cells") / F.sum("cells").over(Window.partitionBy("column_name"))
    )
    return _count_types_by_column(df).select(
        "column_name", "cell_type", "cells", percent.alias("percent")
    )


def choose_column_types(df: DataFrame, thresholds: Sequence[int] = (100,)) -> DataFrame:
    """Apply ``choose_types`` to every string column in ``df``."""
    type_counts = pad_missing_columns(
        _count_types_by_column(df), get_string_columns(df)
    )
    return choose_types(type_counts, ["column_name"], thresholds).drop("cells")


def infer_types(
    df: DataFrame,
    threshold: int = 100,
    prefer_decimal: bool = False,
    keep_digits: bool = False,
) -> dict[str, str]:
    """Return the inferred type of each string column, in column order.

    With ``prefer_decimal``, a float column uses the smallest decimal type that represents it exactly, if one exists.
    With ``keep_digits``, a column that would lose precision as a double uses that decimal type, or else stays text.
    """
    column_types = {
        row.column_name: row.column_type
        for row in choose_column_types(df, [threshold]).collect()
    }
    float_columns = [
        name for name, column_type in column_types.items() if column_type == FLOAT
    ]
    for name, is_fixed_point, int_digits, scale, is_lossy in (
        _collect_precision_stats(df, float_columns)
        if prefer_decimal or keep_digits
        else ()
    ):
        if (
            is_fixed_point
            and int_digits + scale <= MAX_DECIMAL_DIGITS
            and (prefer_decimal or is_lossy)
        ):
            column_types[name] = f"DECIMAL({int_digits + scale},{scale})"
        elif keep_digits and is_lossy:
            column_types[name] = cells.TEXT
    return {name: column_types[name] for name in get_string_columns(df)}


def _count_types_by_column(df: DataFrame) -> DataFrame:
    return count_cell_types(
        melt(repartition_if_small(df), [], get_string_columns(df)), ["column_name"]
    )


def _collect_precision_stats(df: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Collect numeric precision statistics for each column.

    Each row holds the column name, whether all numbers are fixed-point (no exponent), the maximum integer digits,
    the maximum scale, and whether casting to double loses precision.
    """

    def extract_digits(number: str) -> str:
        return f"trim(BOTH '0' FROM regexp_replace({number}, '[eE].*|[^0-9]', ''))"

    if not columns:
        return []
    round_tripped = "format_string('%.14e', double(value))", "string(double(value))"
    return (
        melt(df, [], columns)
        .where(matches_pattern("value", cells.FLOAT_PATTERN))
        .groupBy("column_name")
        .agg(
            F.expr(f"bool_and({matches_pattern('value', cells.DECIMAL_PATTERN)})"),
            F.expr(
                "greatest(max(length(regexp_extract(value, '^[+-]?0*([0-9]*)'))), 1)"
            ),
            F.expr("max(length(regexp_extract(value, '[.]([0-9]*)')))"),
            F.expr(
                f"bool_or({extract_digits('value')} NOT IN ({', '.join(map(extract_digits, round_tripped))}))"
            ),
        )
        .collect()
    )
