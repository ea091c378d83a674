"""Profiling, validation and type conversion jobs for sheets: tables of string columns with a line number."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.cells import BIGINT, BOOLEAN, DATE, FLOAT, INT
from millrace.functions.measures import verdict
from millrace.ingest import audits, conversion, inference
from millrace.operators.frames import union_with_label
from millrace.operators.serial import with_serial_id
from millrace.session import run_concurrently, new_checkpoint_dir
from millrace.sources.serial_table import SerialTable
from millrace.sources.storage import read_table, table_path, write_table

SHEET, LINE = "member_sheet", "line_no"
MEMBER_TYPES = {
    "age": INT,
    "account_no": BIGINT,
    "is_active": BOOLEAN,
    "balance": FLOAT,
    "renewed_on": DATE,
}
MEMBER_FORMATS = {
    "is_active": audits.BOOLEAN_FORMAT,
    "tier": audits.enum_format(["free", "plus", "pro"]),
    "member_ref": audits.UUID_FORMAT,
}


def type_profile(spark: SparkSession, data_dir: str, table: str = SHEET) -> DataFrame:
    """Classify every cell and return the count and percentage per column and type."""
    return inference.profile_types(read_table(spark, data_dir, table))


def infer_column_types(
    spark: SparkSession,
    data_dir: str,
    table: str = SHEET,
    thresholds: Sequence[int] = (100, 95),
) -> DataFrame:
    """Infer each column's type at each threshold, the minimum percentage of cells that must match the type."""
    return inference.choose_column_types(read_table(spark, data_dir, table), thresholds)


def null_token_audit(
    spark: SparkSession, data_dir: str, table: str = SHEET
) -> DataFrame:
    """Count empty cells and fail columns that use the literal string "null" for missing values."""
    counts_df = audits.null_tokens(read_table(spark, data_dir, table), LINE)
    return counts_df.withColumn("status", verdict(F.col("null_tokens") == 0))


def format_audit(
    spark: SparkSession,
    data_dir: str,
    table: str = SHEET,
    formats: Mapping[str, audits.CellFormat] = MEMBER_FORMATS,
) -> DataFrame:
    """Count valid and invalid values in boolean, UUID and enum columns."""
    return audits.audit_formats(read_table(spark, data_dir, table), formats, LINE)


def normalize_dates(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    table: str = SHEET,
    column: str = "joined_on",
    result: str = "joined_at",
) -> DataFrame:
    """Write a column of mixed date formats as timestamps; invalid dates go to the ``status=invalid`` partition."""
    parsed_df = conversion.with_moment(
        read_table(spark, data_dir, table).select(LINE, column), column, result
    )
    return write_table(
        parsed_df,
        target_dir or new_checkpoint_dir(spark, "dates"),
        f"{table}_{result}",
        partition_by="status",
    )


def surrogate_key(
    spark: SparkSession,
    data_dir: str,
    table: str = SHEET,
    columns: Sequence[str] = ("member_ref", "full_name"),
    last_id: int = 0,
) -> DataFrame:
    """Assign gapless surrogate keys in file order, starting after ``last_id``."""
    return with_serial_id(
        read_table(spark, data_dir, table).select(LINE, *columns), LINE, last_id
    )


def serial_load(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    load_id: str,
    table: str = "member_sheet",
) -> DataFrame:
    """Append a sheet to a table, keeping serial ids unique and gapless under concurrent loads.

    ``load_id`` identifies this load so that reruns are idempotent. Returns the full table.
    """
    target = SerialTable(spark, table_path(target_dir, table))
    if load_id not in target.parts():
        target.append(with_serial_id(read_table(spark, data_dir, table), LINE), load_id)
    return target.read()


def typed_load(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    table: str = SHEET,
    types: Mapping[str, str] = MEMBER_TYPES,
) -> DataFrame:
    """Cast columns to ``types``, writing valid rows to ``<table>_loaded`` and the rest to ``<table>_rejected``."""
    output_dir = target_dir or new_checkpoint_dir(spark, "typed")
    splits = zip(
        ("loaded", "rejected"),
        conversion.split_by_fit(read_table(spark, data_dir, table), types),
        strict=True,
    )
    loaded_df, rejected_df = run_concurrently(
        spark,
        lambda split: write_table(split[1], output_dir, f"{table}_{split[0]}"),
        splits,
    )
    dfs_by_status = {
        "loaded": loaded_df.select(LINE, *types),
        "rejected": rejected_df.select(LINE, "bad_columns"),
    }
    combined_df = union_with_label(dfs_by_status, "status")
    return combined_df.select(LINE, "status", *types, "bad_columns")
