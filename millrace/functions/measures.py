"""Column expressions shared by metrics and data quality checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from millrace.functions.sql_text import identifier

PASS = "pass"
FAIL = "fail"
SKIPPED = "skipped"
ERROR = "error"


def finite_or_null(column: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    value = f"double({identifier(column)})"
    return F.expr(f"IF(abs({value}) < double('Infinity'), {value}, NULL)")


def signed_log_scale(column: str) -> str:
    """Return SQL for a signed log transform, which compresses long tails. Non-finite values become null."""
    value = f"double({identifier(column)})"
    return f"IF(abs({value}) < double('Infinity'), sign({value}) * log1p(abs({value})), NULL)"


def is_missing(field: StructField, empty_text: bool = False) -> Column:
    """Return whether a value is null or NaN. With ``empty_text``, empty strings also count as missing."""
    name = identifier(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.expr(f"{name} IS NULL OR isnan({name})")
    if empty_text and isinstance(field.dataType, StringType):
        return F.expr(f"{name} IS NULL OR {name} = ''")
    return F.expr(f"{name} IS NULL")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def verdict(passed: Column) -> Column:
    """Map a condition to ``pass`` or ``fail``, or to ``skipped`` when it is null because nothing was measured."""
    return F.when(passed, PASS).when(~passed, FAIL).otherwise(SKIPPED)


def meets_threshold(column: str, threshold: float) -> Column:
    """Return whether a score is at or above a threshold. Null scores return false, so they trigger no alert."""
    return F.coalesce(F.col(column) >= threshold, F.lit(False))


def is_failed_or_errored(status_col: str = "status") -> Column:
    """Return whether a check failed or could not run."""
    return F.col(status_col).isin(FAIL, ERROR)
