"""Count rows and non-null values from Parquet footer statistics, without scanning the data."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from itertools import takewhile
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, VariantType

from millrace.quality.metrics import column_of
from millrace.session import with_settings

log = logging.getLogger(__name__)

# Only Spark's DataSource V2 Parquet reader supports aggregate pushdown to footer statistics.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_WRITE_ID_PATTERN = re.compile(r"/part-\d+-([0-9a-f-]{36})[^/]*$")


def count_non_nulls(
    df: DataFrame, columns: Sequence[str] = ()
) -> tuple[int, dict[str, int]]:
    """Return the row count and the non-null count of each column or nested field.

    Counts unavailable from the footers are computed in a single scan of only those columns. If the footers have no
    statistics, all counts fall back to that scan.
    """
    row_count, non_null_counts = None, {}
    if (pushdown_df := build_footer_count_query(df, columns)) is not None:
        try:
            row_count, *counts = pushdown_df.collect()[0]
            non_null_counts = dict(zip(pushdown_df.columns[1:], counts, strict=True))
        except (PySparkException, Py4JJavaError):
            log.info("the footers have no usable statistics, so the table is scanned")
    if row_count is None:
        non_null_counts = {}
    columns_to_scan = [name for name in columns if name not in non_null_counts]
    if columns_to_scan or row_count is None:
        row_count, *counts = _aggregate_counts(df, columns_to_scan).collect()[0]
        non_null_counts.update(zip(columns_to_scan, counts, strict=True))
    return row_count, {name: non_null_counts[name] for name in columns}


def build_footer_count_query(df: DataFrame, columns: Sequence[str]) -> DataFrame | None:
    """Build a footer-only query for row and non-null counts, or return ``None`` if ``df`` is not a plain Parquet scan.

    Spark looks up column statistics by position. Columns are therefore included only if they precede the first nested
    column and all files come from a single write, which guarantees consistent column positions.
    """
    is_plain_scan = (
        df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    )
    paths = df.inputFiles() if is_plain_scan else []
    if not paths or not all(path.endswith(".parquet") for path in paths):
        return None
    parquet_df = with_settings(
        df.sparkSession, _AGGREGATE_PUSHDOWN_SETTINGS
    ).read.parquet(*map(_escape_glob, paths))
    write_ids = {
        match[1] if (match := _WRITE_ID_PATTERN.search(path)) else path
        for path in paths
    }
    pushdown_columns = (
        {field.name for field in takewhile(_is_primitive, parquet_df.schema)}
        if len(write_ids) == 1
        else ()
    )
    return _aggregate_counts(
        parquet_df, [name for name in columns if name in pushdown_columns]
    )


def _aggregate_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.agg(
        F.count("*"), *(F.count(column_of(df, name)).alias(name) for name in columns)
    )


def _is_primitive(field: StructField) -> bool:
    return isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, VariantType
    )


def _escape_glob(uri: str) -> str:
    """Decode a file URI and escape its glob metacharacters so that it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
