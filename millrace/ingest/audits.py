"""Data quality audits that count empty and invalid cells in untyped tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import cells
from millrace.functions.sql_text import matches_pattern, identifier
from millrace.ingest.inference import get_string_columns
from millrace.operators.frames import aggregate_rows, melt, pad_missing_columns


class CellFormat(NamedTuple):
    """A named validation rule with a regex that a cell must fully match."""

    rule: str
    pattern: str


BOOLEAN_FORMAT = CellFormat("boolean", cells.BOOLEAN_PATTERN)
UUID_FORMAT = CellFormat("uuid", cells.UUID_PATTERN)


def enum_format(allowed_values: Sequence[str]) -> CellFormat:
    """Return a format that requires a cell to equal one of ``allowed_values``."""
    return CellFormat("enum", "|".join(map(re.escape, allowed_values)))


def null_tokens(df: DataFrame, line_col: str) -> DataFrame:
    """Count empty cells and literal "null" tokens per string column, and report the first line with such a token."""
    is_null_token = (
        f"octet_length(value) = 4 AND {matches_pattern('value', '(?i)null')}"
    )
    columns = get_string_columns(df)
    return (
        pad_missing_columns(melt(df, [line_col], columns), columns)
        .groupBy("column_name")
        .agg(
            F.expr(
                f"count({identifier(line_col)}) FILTER (WHERE {cells.is_empty('value')}) AS empty_cells"
            ),
            F.expr(f"count_if({is_null_token}) AS null_tokens"),
            F.expr(
                f"min({identifier(line_col)}) FILTER (WHERE {is_null_token}) AS first_line"
            ),
        )
    )


def audit_formats(
    df: DataFrame, formats: Mapping[str, CellFormat], line_col: str
) -> DataFrame:
    """Count valid, invalid and empty cells per column in ``formats``, and report the first invalid line."""
    results = []
    for name, (rule, pattern) in formats.items():
        column = identifier(name)
        is_valid = f"IF({column} != '', {matches_pattern(column, pattern)}, NULL)"
        results.append(
            {
                "column_name": F.lit(name),
                "rule": F.lit(rule),
                "valid_cells": F.expr(f"count_if({is_valid})"),
                "invalid_cells": F.expr(f"count_if(NOT {is_valid})"),
                "empty_cells": F.expr(f"count_if({cells.is_empty(column)})"),
                "first_invalid_line": F.expr(
                    f"min(IF(NOT {is_valid}, {identifier(line_col)}, NULL))"
                ),
            }
        )
    return aggregate_rows(df, results)
