"""Parallel, lossless CSV reader that splits files into records at newlines outside quoted fields."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.csv_records import RECORD_PATTERN, csv_fields
from millrace.functions.sql_text import matches_pattern
from millrace.ingest.conversion import with_types
from millrace.ingest.inference import infer_types
from millrace.ingest.uploads import CSV_CONTENT_TYPE, MalformedCsv
from millrace.operators.frames import local_frame
from millrace.operators.joins import summary_join
from millrace.operators.sequences import SlicedWindow, group_total, running_sum
from millrace.session import run_concurrently, new_checkpoint_dir
from millrace.sources.files import FileEntry, copy_file, is_file, list_entries
from millrace.sources.storage import checkpoint_rows

# File names that Spark's readers silently skip.
_HIDDEN_FILE_PATTERN = re.compile(r"\A[._]|\._COPYING_\Z")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header, or a directory of part files, as string columns.

    Empty or duplicate column names are suffixed with their index. Raises ``MalformedCsv`` on a malformed record.
    """
    is_single_file = is_file(spark, path)
    files = [
        f
        for f in list_entries(spark, path)
        if is_single_file or not _HIDDEN_FILE_PATTERN.search(f.name)
    ]
    records = _read_records(spark, files).withColumn(
        "fields", csv_fields("record_text")
    )
    headers = [
        row.fields
        for row in records.where("record_pos = 1").select("fields").distinct().take(2)
    ]
    if len(headers) != 1 or not headers[0]:
        raise MalformedCsv(f"{path} does not have one well-formed header")
    header = headers[0]
    lowercased = [name.lower() for name in headers[0]]
    columns = [
        name if name and lowercased.count(name.lower()) == 1 else f"{name}_{i}"
        for i, name in enumerate(header)
    ]
    data = records.where("record_pos > 1 AND record_text != ''")
    if (
        bad_row := data.where(f"NOT array_size(fields) <=> {len(columns)}")
        .orderBy("file_name", "record_pos")
        .first()
    ):
        raise MalformedCsv(
            f"line {bad_row.record_pos} of {bad_row.file_name} does not begin a record that fits the header"
        )
    return data.selectExpr(
        *(f"nullif(get(fields, {i}), '')" for i in range(len(columns)))
    ).toDF(*columns)


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV and infer types from all rows. Only empty strings become null, and numbers keep full precision."""
    raw_df = read_csv(spark, path)
    return with_types(raw_df, infer_types(raw_df, keep_digits=True))


def read_uploads_and_records(
    spark: SparkSession, directory: str
) -> tuple[DataFrame, DataFrame]:
    """Read a directory into the ``uploads`` and ``records`` DataFrames expected by ``load_uploads``.

    Every file is included, regardless of name or size. ``uploaded_at`` is the file's modification time.
    ``upload_id`` is a hash of its name and records, so it is stable when only the modification time changes.
    """
    files = [entry for entry in list_entries(spark, directory) if entry.is_file]
    records = _read_records(spark, files)
    checksums = records.groupBy("file_name").agg(
        F.expr("bit_xor(xxhash64(record_pos, record_text)) AS content")
    )
    headers = records.where("record_pos = 1").select("file_name", "record_text")
    metadata = local_frame(
        spark,
        [(entry.name, entry.modified_ms) for entry in files],
        "file_name string, ms bigint",
    )
    uploads = metadata.join(
        checksums.join(headers, "file_name"), "file_name", "left"
    ).selectExpr(
        "shiftrightunsigned(xxhash64(file_name, content), 1) AS upload_id",
        "file_name",
        "timestamp_millis(ms) AS uploaded_at",
        f"IF(file_name RLIKE '(?i)[.]csv$', '{CSV_CONTENT_TYPE}', 'application/octet-stream') AS content_type",
        "coalesce(record_text, '') AS header_text",
    )
    uploads = checkpoint_rows(uploads, "csv-files")
    data = summary_join(
        records.where("record_pos > 1"),
        uploads.select("file_name", "upload_id"),
        ["file_name"],
    )
    return uploads, data.select("upload_id", "record_pos", "record_text")


def _read_records(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Return ``file_name``, ``record_text`` and ``record_pos`` (the starting line number) for each record.

    Files are split at any newline and read in parallel. A line continues the previous record if an odd number of
    quotes precedes it.
    """
    lines = _read_numbered_lines(spark, files)
    # A stray quote flips the quote parity and would merge many lines into one record. Such a file is rejected
    # anyway, so leave its lines unmerged; at least one of them will be a malformed record.
    balanced_line = """IF(continues, '"', '') || IF(stays_open, text || '"', text)"""
    malformed_files = lines.where(
        f"unbalanced OR NOT {matches_pattern(balanced_line, RECORD_PATTERN)}"
    ).selectExpr("file_name", "true AS broken")
    lines = summary_join(lines, malformed_files.distinct(), ["file_name"])
    is_multiline = F.expr("broken IS NULL AND (continues OR stays_open)")
    single_line = lines.where(~is_multiline).selectExpr(
        "file_name", "line_no AS record_pos", "text AS record_text"
    )
    return single_line.unionByName(
        checkpoint_rows(
            _merge_multiline_records(lines.where(is_multiline)), "csv-records"
        )
    )


def _read_lines(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Read the lines of all files. Files that Spark would skip are read from staged copies named ``x<name>x``."""

    def read_text(paths: list[str], name_sql: str) -> DataFrame:
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        return spark.read.text(escaped_paths, lineSep="\n").selectExpr(
            f"{name_sql} AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS place",
            "value AS text",
            """length(value) - length(replace(value, '"')) AS quotes""",
        )

    name_sql = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    staging_dir = new_checkpoint_dir(spark, "csv-copies")
    copies = {
        entry.path: f"{staging_dir}/x{entry.name}x"
        for entry in files
        if _HIDDEN_FILE_PATTERN.search(entry.name)
    }
    run_concurrently(
        spark, lambda source: copy_file(spark, source, copies[source]), copies
    )
    lines = read_text(
        [entry.path for entry in files if entry.path not in copies], name_sql
    )
    return (
        lines.union(
            read_text(
                list(copies.values()), f"substr({name_sql}, 2, length({name_sql}) - 2)"
            )
        )
        if copies
        else lines
    )


def _read_numbered_lines(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Number each line and flag whether it starts (``continues``) or ends (``stays_open``) inside a quoted field."""
    # Checkpoint to freeze the generated row IDs, which depend on how the files were split.
    lines = checkpoint_rows(_read_lines(spark, files), "csv-lines")
    with_counts = SlicedWindow(lines, ["file_name"], ["split_start", "place"]).annotate(
        lines,
        line_no=running_sum(F.lit(1)),
        quotes_so_far=running_sum("quotes"),
        all_quotes=group_total("quotes"),
    )
    numbered = with_counts.selectExpr(
        "file_name",
        "line_no",
        "(quotes_so_far - quotes) % 2 = 1 AS continues",
        "quotes_so_far % 2 = 1 AS stays_open",
        "all_quotes % 2 = 1 AS unbalanced",
        "IF(quotes_so_far % 2 = 0 AND endswith(text, chr(13)), left(text, length(text) - 1), text) AS text",
    )
    return checkpoint_rows(numbered, "csv-lines")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble records that span multiple lines."""
    window = SlicedWindow(lines, ["file_name"], ["line_no"])
    record_text_sql = (
        "array_join(sort_array(collect_list(struct(line_no, text))).text, chr(10))"
    )
    return (
        window.annotate(lines, record=running_sum(F.expr("int(NOT continues)")))
        .groupBy("file_name", "record")
        .agg(
            F.min("line_no").alias("record_pos"),
            F.expr(record_text_sql).alias("record_text"),
        )
        .drop("record")
    )
