"""Jobs that preview, clean, summarize and profile tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import timestamp_literal
from millrace.ingest.csv_files import read_seed
from millrace.operators.frames import union_with_label
from millrace.operators.ranking import get_first_rows
from millrace.quality import keys, profile
from millrace.quality.daily_summaries import (
    compute_cumulative_metrics,
    compute_daily_summaries,
)
from millrace.session import new_checkpoint_dir
from millrace.sources.databases import open_database, read_tables
from millrace.sources.storage import (
    read_table,
    replace_partitions,
    table_path,
    write_table,
)
from millrace.sources.tables import NUMERIC_FEATURES, PREDICTIONS, SHOP_TABLE_NAMES

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def preview(
    spark: SparkSession,
    data_dir: str,
    table: str = "raw_orders",
    count: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return a table's first rows, sorted by all columns so the result is deterministic."""
    return get_first_rows(_read(spark, data_dir, table), count)


def complete_rows(
    spark: SparkSession, data_dir: str, table: str = "predictions"
) -> DataFrame:
    """Drop rows that contain a null, NaN or empty string."""
    return profile.drop_rows_with_missing(_read(spark, data_dir, table))


def exclude_value(
    spark: SparkSession,
    data_dir: str,
    table: str = "predictions",
    column: str = "channel",
    value: str = "phone",
) -> DataFrame:
    """Drop rows where ``column`` equals ``value``."""
    return profile.drop_rows_with_value(_read(spark, data_dir, table), column, value)


def describe_table(
    spark: SparkSession, data_dir: str, table: str = "raw_payments"
) -> DataFrame:
    """Compute summary statistics for every numeric column, with exact quartiles."""
    df = _read(spark, data_dir, table)
    return profile.describe(df, profile.get_numeric_columns(df))


def clean_and_describe(
    spark: SparkSession,
    data_dir: str,
    table: str = "predictions",
    column: str = "channel",
    value: str = "phone",
    ignore: Sequence[str] = ("prediction_id",),
) -> DataFrame:
    """Clean a table and compute summary statistics for the numeric columns not in ``ignore``.

    Logs five input rows, then drops incomplete rows and rows where ``column`` equals ``value``.
    """
    df = _read(spark, data_dir, table)
    log.info("%s begins with:\n%s", table, "\n".join(map(str, df.head(PREVIEW_ROWS))))
    cleaned_df = profile.drop_rows_with_value(
        profile.drop_rows_with_missing(df), column, value
    )
    return profile.describe(
        cleaned_df,
        [name for name in profile.get_numeric_columns(df) if name not in ignore],
    )


def describe_approx(
    spark: SparkSession,
    data_dir: str,
    table: str = "predictions",
    columns: Sequence[str] = (*NUMERIC_FEATURES, "score"),
) -> DataFrame:
    """Compute summary statistics for numeric columns in one scan, with approximate quartiles."""
    return profile.describe_approximately(_read(spark, data_dir, table), columns)


def missing_counts(
    spark: SparkSession, data_dir: str, table: str = "predictions"
) -> DataFrame:
    """Count the null or NaN values in each column."""
    return profile.count_missing(_read(spark, data_dir, table))


def duplicate_rows(
    spark: SparkSession, data_dir: str, table: str = "predictions"
) -> DataFrame:
    """Count duplicate rows, excluding the first occurrence of each."""
    return profile.count_duplicates(_read(spark, data_dir, table))


def catalog_profile(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    tables: Sequence[str] = (
        "user_changes",
        "payment_changes",
        *SHOP_TABLE_NAMES,
        "predictions",
        "ground_truth",
    ),
) -> DataFrame:
    """Report each table's columns, types, missing values and duplicate rows. An empty ``tables`` selects all tables."""
    table_dfs = read_tables(open_database(spark, data_dir), tables)
    report = union_with_label(
        {name: profile.profile_table(df) for name, df in table_dfs.items()},
        "table_name",
    )
    return write_table(
        report, report_dir or new_checkpoint_dir(spark, "reports"), "catalog_profile"
    )


def incremental_column_metrics(
    spark: SparkSession,
    data_dir: str,
    summary_dir: str | None = None,
    since: date | None = None,
    until: date | None = None,
    columns: Sequence[str] = (*NUMERIC_FEATURES, "score"),
) -> DataFrame:
    """Summarize predictions per day from ``since`` to ``until`` (default: all days) and return cumulative metrics.

    Only that date range is read and only its summary partitions are overwritten; the rest come from earlier runs.
    """
    df = PREDICTIONS.read(spark, data_dir)
    if since:
        df = df.where(
            F.col("ts") >= timestamp_literal(datetime.combine(since, time.min))
        )
    if until:
        df = df.where(
            F.col("ts") <= timestamp_literal(datetime.combine(until, time.max))
        )
    summaries = compute_daily_summaries(
        df.selectExpr("prediction_id", "date(ts) AS day", *columns).distinct(), columns
    )
    path = table_path(
        summary_dir or new_checkpoint_dir(spark, "summaries"), "daily_summaries"
    )
    return compute_cumulative_metrics(
        replace_partitions(summaries.hint("rebalance", "day"), path, "day")
    )


def candidate_keys(
    spark: SparkSession,
    data_dir: str,
    table: str = "member_sheet",
    columns: Sequence[str] = (
        "account_no",
        "age",
        "call_time",
        "city",
        "full_name",
        "renewed_on",
        "tier",
    ),
    min_share: float = keys.MIN_RATIO,
) -> DataFrame:
    """Find the minimal column combinations that uniquely identify nearly every row."""
    return keys.find_candidate_keys(_read(spark, data_dir, table), columns, min_share)


def foreign_key_discovery(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = SHOP_TABLE_NAMES,
    min_share: float = keys.MIN_RATIO,
) -> DataFrame:
    """Evaluate integer columns as candidate foreign keys to other tables."""
    return keys.find_foreign_key_candidates(
        read_tables(open_database(spark, data_dir), tables), min_share
    )


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table by name, or a CSV file with a header row by file name."""
    if table.lower().endswith(".csv"):
        return read_seed(spark, f"{data_dir}/{table}")
    return read_table(spark, data_dir, table)
