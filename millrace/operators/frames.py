"""Helpers for creating, unioning and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.sql_text import quote

SPLIT_BYTES = 128 << 20


def local_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of settings or summary values. Arrow embeds it in the plan, so no Python worker starts."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns, to_arrow_schema(schema)), schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's name in a leading column named ``label_col``."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def melt(
    rows: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, Column] | Sequence[str],
) -> DataFrame:
    """Unpivot to one row per input row and value column, with ``id_cols``, ``column_name`` and ``value``."""
    if isinstance(values, Mapping):
        rows = rows.select(
            *id_cols, *(value.alias(name) for name, value in values.items())
        )
    return rows.unpivot(
        list(id_cols), [quote(name) for name in values], "column_name", "value"
    )


def pad_missing_columns(rows: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add an all-null row per ``column_name``, so that grouping also reports columns without values."""
    return union_by_name(
        [
            rows,
            rows.sparkSession.sql(
                "SELECT explode(?) AS column_name", args=[list(column_names)]
            ),
        ]
    )


def aggregate_rows(
    rows: DataFrame, agg_specs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in one pass and return one output row per mapping."""
    structs = [
        F.struct(*(expr.alias(name) for name, expr in spec.items()))
        for spec in agg_specs
    ]
    return rows.agg(F.array(*structs).alias("results")).select(F.inline("results"))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the stored size of a DataFrame's inputs without running a job. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_underpartitioned(rows: DataFrame) -> bool:
    """Return whether the input is too small, and in too few files, to give every core a scan partition."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        estimate_input_bytes(rows) < cores * SPLIT_BYTES
        and len(rows.inputFiles()) < cores
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an underpartitioned input across all cores before expensive per-row work. Large inputs are unchanged."""
    if is_underpartitioned(rows):
        return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return rows
