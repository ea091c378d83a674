"""Data cleaning and profiling."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from millrace.functions.measures import finite_or_null, is_missing, total
from millrace.functions.sql_text import identifier, quote
from millrace.operators.frames import (
    aggregate_rows,
    estimate_input_bytes,
    melt,
    pad_missing_columns,
)
from millrace.operators.joins import flag_possible_matches
from millrace.operators.quantiles import (
    compute_cumulative_counts,
    mean,
    quantile,
    sample_stddev,
)
from millrace.operators.skew import UNKNOWN_BYTES

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# Up to this stored size, shuffling a row costs about as much as shuffling its hash.
NARROW_ROW_BYTES = 16


def drop_rows_with_missing(df: DataFrame) -> DataFrame:
    """Drop rows that have a null, NaN or empty string in any column."""
    return df.where(
        ~reduce(or_, (is_missing(field, empty_text=True) for field in df.schema))
    )


def drop_rows_with_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Drop rows where ``column`` equals ``value``, using null-safe equality."""
    return df.where(~F.col(quote(column)).eqNullSafe(value))


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min, max and exact quartiles, ignoring nulls and NaN."""
    values_df = melt(
        df,
        [],
        {name: F.expr(f"nanvl(double({identifier(name)}), NULL)") for name in columns},
    )
    counts_df = compute_cumulative_counts(
        values_df, ["column_name"], [0, *QUARTILES.values(), 1]
    )
    return (
        pad_missing_columns(counts_df, columns)
        .groupBy("column_name")
        .agg(
            total("copies").alias("n"),
            mean().alias("mean"),
            sample_stddev().alias("std"),
            F.min("value").alias("min_value"),
            *(
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )


def describe_approximately(
    df: DataFrame, columns: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Approximate ``describe`` on finite values without shuffling them. Quartile rank error is <= n / ``accuracy``."""
    values_df = melt(df, [], {name: finite_or_null(name) for name in columns})
    quartiles = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    return (
        pad_missing_columns(values_df, columns)
        .groupBy("column_name")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min_value"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("value").alias("max_value"),
        )
    )


def count_missing(df: DataFrame) -> DataFrame:
    """Count null or NaN values, returning one row per ``column_name``."""
    metrics = [
        {"column_name": F.lit(field.name), "missing": F.count_if(is_missing(field))}
        for field in df.schema
    ]
    return aggregate_rows(df, metrics)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``duplicate_rows`` (exact duplicates beyond the first occurrence)."""
    count = F.col("_copies")
    return _count_row_occurrences(df).agg(
        total(count).alias("row_count"), total(count - 1).alias("duplicate_rows")
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's position, type and missing count, along with the table's row and duplicate counts."""
    # Rename columns by position to avoid collisions with the helper columns added below.
    renamed_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    if _should_prehash(df):
        counts_df = _count_row_occurrences(_nullify_unique_rows(renamed_df))
    else:
        counts_df = _count_row_occurrences(renamed_df).withColumn(
            "_lone", F.lit(None).cast("array<boolean>")
        )
    count = F.col("_copies")
    missing_flags = F.col("_lone")
    table_counts = {
        "row_count": total(count),
        "duplicate_rows": total(F.when(missing_flags.isNull(), count - 1)),
    }
    metrics = [
        {
            "column_name": F.lit(field.name),
            "position": F.lit(index + 1),
            "data_type": F.lit(
                field.dataType.simpleString().partition("<")[0].removesuffix("_ntz")
            ),
            "missing": total(
                F.when(
                    F.coalesce(
                        missing_flags[index], is_missing(renamed_df.schema[index])
                    ),
                    count,
                )
            ),
            **table_counts,
        }
        for index, field in enumerate(df.schema)
    ]
    return aggregate_rows(counts_df, metrics)


def _should_prehash(df: DataFrame) -> bool:
    """Return whether prehashing is worth an extra scan. False for narrow rows or unknown size (e.g. a database)."""
    input_bytes = estimate_input_bytes(df)
    return input_bytes < UNKNOWN_BYTES and input_bytes > NARROW_ROW_BYTES * df.count()


def _nullify_unique_rows(df: DataFrame) -> DataFrame:
    """Null out all columns in rows known to be unique, so partial aggregation collapses them before the shuffle.

    For those rows, ``_lone`` flags which values were originally missing; for all others it is null. A separate scan
    finds duplicate row hashes. Hashes are only used to rule out duplicates, so collisions do not affect the counts.
    """
    # Equal maps, and strings that are equal under a collation, may hash differently.
    hash_cols = (
        field.name
        for field in df.schema
        if not re.search("map<|collate", field.dataType.simpleString())
    )
    hashed_df = df.withColumn("_hash", F.xxhash64(F.lit(0), *hash_cols))
    duplicate_hashes_df = (
        hashed_df.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    maybe_duplicate = F.col("_likely")
    masked_cols = (
        F.when(maybe_duplicate, F.col(name)).alias(name) for name in df.columns
    )
    missing_flags = F.when(
        ~maybe_duplicate, F.array(*map(is_missing, df.schema))
    ).alias("_lone")
    return flag_possible_matches(hashed_df, duplicate_hashes_df, "_likely").select(
        *masked_cols, missing_flags
    )


def _count_row_occurrences(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(quote, df.columns)).agg(F.count("*").alias("_copies"))
