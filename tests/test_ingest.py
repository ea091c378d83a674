"""Tests for CSV column naming, type inference and loading. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import os
from datetime import date

import pytest
from millrace.ingest import inference
from millrace.plans import sheets
from millrace.sources.storage import read_table
from tests.support import collect_rows


def as_csv(rows, line_terminator="\r\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def test_prefer_decimal_infers_precision_and_scale(frame):
    df = frame([("-120.5", "1e3"), (".125", "1.5")], "plain string, scientific string")
    assert inference.infer_types(df, prefer_decimal=True) == {
        "plain": "DECIMAL(6,3)",
        "scientific": "FLOAT",
    }


def test_rejected_rows_and_invalid_dates_preserve_raw_text(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path)
    source_df = read_table(spark, odd_dir, "member_sheet")
    sheets.typed_load(spark, odd_dir, output_dir)
    sheets.normalize_dates(spark, odd_dir, output_dir)
    rejected_df = read_table(spark, output_dir, "member_sheet_rejected").drop(
        "bad_columns"
    )
    invalid_df = spark.read.parquet(
        f"{output_dir}/member_sheet_joined_at.parquet/status=invalid"
    ).drop("joined_at")
    for df in (rejected_df, invalid_df):
        assert set() < set(collect_rows(df)) < set(collect_rows(source_df, *df.columns))
    assert (
        read_table(spark, output_dir, "member_sheet_loaded").columns
        == source_df.columns
    )
