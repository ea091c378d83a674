"""Operators on ingested change data capture (CDC) logs.

A log has the columns ``record_offset``, ``record_partition``, ``record_timestamp``, ``record_key`` and the
envelope ``record_value``. ``extract_row_changes`` converts its records into the changes that other operators take.
Changes are ordered by the database's log sequence number ``lsn``, never by arrival order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.sql_text import quote
from millrace.operators.frames import union_by_name
from millrace.operators.joins import (
    MAX_BROADCAST_ROWS,
    MAX_SCREENED_KEYS,
    screen,
    summary_join,
)
from millrace.operators.ranking import newest_per_group, top_n_per_group
from millrace.operators.sequences import SlicedWindow, lead_value, previous, running_sum
from millrace.session import session_settings

CREATE = "c"
UPDATE = "u"
DELETE = "d"
SNAPSHOT = "r"
OPERATIONS = (CREATE, UPDATE, DELETE, SNAPSHOT)

RECORD_KEY = ("record_partition", "record_offset")
RECORD_ORDER = ("record_timestamp", "record_offset", "record_partition")
CHANGE_ORDER = ("lsn", *RECORD_KEY)
OFFSET_BLOCK_BITS = 16
# Average number of full records per task when deduplicating a large log.
TASK_RECORDS = 2 << OFFSET_BLOCK_BITS
SMALL_SPLIT_BYTES = 16 << 20


def flatten_envelope(
    log: DataFrame,
    root: str | None = "record_value",
    prefixes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Flatten the envelope into one lower-case column per field, in schema order.

    A field of a nested struct is prefixed with the struct's name, unless ``prefixes`` overrides it; the structs
    listed there come first. With ``root=None`` the table's top-level columns are treated as the envelope.
    """
    prefixes = prefixes or {}
    envelope = log.select(f"{quote(root)}.*") if root else log
    columns = []
    for field in sorted(envelope.schema, key=lambda field: field.name not in prefixes):
        if isinstance(field.dataType, StructType):
            prefix = prefixes.get(field.name, f"{field.name}_")
            columns += [
                f"{quote(field.name)}.{quote(nested_name)} AS {quote((prefix + nested_name).lower())}"
                for nested_name in field.dataType.names
            ]
        else:
            columns.append(f"{quote(field.name)} AS {quote(field.name.lower())}")
    return envelope.selectExpr(*columns)


def get_latest_records(log: DataFrame, key: str, count: int) -> DataFrame:
    """Return the ``count`` most recently sent records per ``key``, regardless of operation, ranked in ``rn``."""
    return top_n_per_group(log, [key], [F.desc(name) for name in RECORD_ORDER], count)


def count_records(
    log: DataFrame, keys: Sequence[str], **min_max_aggs: tuple[Callable, str]
) -> DataFrame:
    """Count distinct ``records`` per group; each of ``min_max_aggs`` pairs ``F.min`` or ``F.max`` with a column.

    Every 64 consecutive offsets share one bitmap, so the count is exact and shuffles a fraction of the records.
    """
    offset_bitmap = F.expr("bit_or(shiftleft(1L, int(record_offset & 63))) AS offsets")
    return (
        log.groupBy(*keys, "record_partition", F.shiftright("record_offset", 6))
        .agg(
            offset_bitmap,
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in min_max_aggs.items()
            ),
        )
        .groupBy(*keys)
        .agg(
            F.sum(F.bit_count("offsets")).alias("records"),
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in min_max_aggs.items()),
        )
    )


def deduplicate_records(log: DataFrame, cluster_col: str) -> DataFrame:
    """Deduplicate records and cluster them by ``cluster_col`` and offset block, in a single shuffle.

    The log is counted first, so that a larger log gets more tasks instead of larger ones: Spark sizes tasks by
    compressed bytes, a small fraction of the envelopes' in-memory size. One sort both groups duplicates and orders
    each task's rows by ``cluster_col`` and ``RECORD_KEY``, so writing them in that order needs no second sort.
    Write the result inside ``use_small_splits``.
    """
    with_block = log.withColumn(
        "_block", F.shiftright("record_offset", OFFSET_BLOCK_BITS)
    )
    keys = (cluster_col, "record_partition", "_block")
    num_partitions = math.ceil(log.count() / TASK_RECORDS)
    shuffle_partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = (
        with_block.repartition(max(num_partitions, shuffle_partitions), *keys)
        if num_partitions > 1
        else with_block.repartition(*keys)
    )
    sort_cols = (cluster_col, *RECORD_KEY)
    dedup_window = Window.partitionBy(
        *sort_cols,
        *(quote(name) for name in with_block.columns if name not in sort_cols),
    )
    numbered_df = repartitioned_df.withColumn(
        "_copy", F.row_number().over(dedup_window.orderBy("record_offset"))
    )
    return numbered_df.where("_copy = 1").drop("_block", "_copy")


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Read files in small splits within this context, unless the user has configured a split size.

    A task that shuffles to very many partitions first buffers all its records, at over ten times their on-disk size.
    """
    return session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(SMALL_SPLIT_BYTES)}
    )


def is_delete(op: str = "op") -> Column:
    """Return a predicate that is true for delete operations."""
    return F.col(op) == DELETE


def image_field(name: str) -> Column:
    """Return a field of the changed row: from the before image for a delete, otherwise from the after image."""
    before = F.col(f"record_value.before.{name}")
    after = F.col(f"record_value.after.{name}")
    return F.when(is_delete("record_value.op"), before).otherwise(after)


def extract_row_changes(log: DataFrame, key: str = "id") -> DataFrame:
    """Extract row-level changes, dropping tombstones, unknown operations and records without a row key or LSN.

    Columns: ``id`` (the row's ``key`` field), ``lsn``, the record's partition and offset, ``op``, ``before``,
    ``after`` and ``changed_ms``, the commit time. Also supports streaming DataFrames.
    """
    changes = log.select(
        image_field(key).alias("id"),
        "record_value.source.lsn",
        *RECORD_KEY,
        "record_value.op",
        "record_value.before",
        "record_value.after",
        F.col("record_value.source.ts_ms").alias("changed_ms"),
    )
    return changes.where(F.col("op").isin(*OPERATIONS)).where(
        "id IS NOT NULL AND lsn IS NOT NULL"
    )


def erase_fields(
    log: DataFrame,
    ids: DataFrame,
    key: str,
    fields: Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Null the ``fields`` of each image whose ``key`` is among the distinct ``ids``; flag those records as ``erased``.

    Up to ``max_rows`` ids are broadcast. Above that, a Bloom filter is applied so only likely matches are shuffled.
    """
    if not max_rows < ids.count() <= MAX_SCREENED_KEYS:
        return _apply_erasure(log, ids, key, fields, max_rows)
    unmatched_df = log
    candidate_dfs = []
    key_paths = [f"record_value.{image}.{key}" for image in ("before", "after")]
    for ordered_paths in (key_paths, key_paths[::-1]):
        candidate_df, unmatched_df = screen(
            unmatched_df.withColumn("_key", F.coalesce(*ordered_paths)),
            ids.toDF("_key"),
        )
        candidate_dfs.append(candidate_df.drop("_key"))
    unchanged_df = unmatched_df.drop("_key").withColumn("erased", F.lit(False))
    return union_by_name(
        [
            _apply_erasure(union_by_name(candidate_dfs), ids, key, fields, max_rows),
            unchanged_df,
        ]
    )


def _apply_erasure(
    log: DataFrame, ids: DataFrame, key: str, fields: Sequence[str], max_rows: int
) -> DataFrame:
    envelope, flagged_df = F.col("record_value"), log
    for image in ("before", "after"):
        erasure_keys = ids.toDF("_key").withColumn(f"_{image}", F.lit(True))
        keyed_df = flagged_df.withColumn("_key", F.col(f"record_value.{image}.{key}"))
        flagged_df = summary_join(keyed_df, erasure_keys, ["_key"], max_rows=max_rows)
        for path in (f"{image}.{name}" for name in fields):
            envelope = envelope.withField(
                path, F.when(F.isnull(f"_{image}"), F.col(f"record_value.{path}"))
            )
    erased = F.coalesce("_before", "_after", F.lit(False)).alias("erased")
    return flagged_df.withColumn("record_value", envelope).select(
        *map(quote, log.columns), erased
    )


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by ``id`` and ``lsn``, keeping the one with the highest partition and offset."""
    return newest_per_group(changes, ["id", "lsn"], RECORD_KEY)


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each id, including deletes."""
    return newest_per_group(changes, ["id"], CHANGE_ORDER)


def get_current_rows(changes: DataFrame) -> DataFrame:
    """Return the state of the source table after applying all changes, with each row's ``last_lsn``."""
    return (
        last_changes(changes)
        .where(~is_delete())
        .select("after.*", F.col("lsn").alias("last_lsn"))
    )


def get_current_rows_with_counts(changes: DataFrame) -> DataFrame:
    """Return ``get_current_rows`` plus each row's last commit time, ``changed_ms``, and its number of ``changes``."""
    latest_change = F.max_by(
        F.struct("op", "after", "lsn", "changed_ms"), F.struct(*CHANGE_ORDER)
    )
    return (
        changes.groupBy("id")
        .agg(latest_change.alias("last"), F.count_distinct("lsn").alias("changes"))
        .where(~is_delete("last.op"))
        .select(
            "last.after.*",
            F.col("last.lsn").alias("last_lsn"),
            "last.changed_ms",
            "changes",
        )
    )


def build_row_versions(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: every row version, numbered per id, with its LSN and time validity ranges.

    A no-op change creates no version; a delete closes the current version without opening a new one.
    """
    id_window = SlicedWindow(changes, ["id"], ["lsn"])
    states = deduplicate_changes(changes).select(
        "id", "lsn", "changed_ms", F.when(~is_delete(), F.col("after")).alias("row")
    )
    transitions = (
        id_window.annotate(states, earlier=previous("row"))
        .where("NOT (row <=> earlier)")
        .drop("earlier")
    )
    intervals = id_window.annotate(
        transitions,
        version=running_sum(F.col("row").isNotNull().cast("int")),
        end=lead_value(F.struct("lsn", "changed_ms")),
    )
    return intervals.where("row IS NOT NULL").selectExpr(
        "id",
        "int(version) AS version",
        *(
            f"row.{quote(name)}"
            for name in changes.schema["after"].dataType.names
            if name != "id"
        ),
        "lsn AS from_lsn",
        "end.lsn AS to_lsn",
        "changed_ms AS valid_from_ms",
        "end.changed_ms AS valid_to_ms",
    )


def find_inconsistent_changes(changes: DataFrame) -> DataFrame:
    """Find changes inconsistent with the previous change: ``id``, ``lsn``, ``op``, ``finding``, ``previous_lsn``.

    ``no_row`` is an update or delete of a row that does not exist, ``double_create`` is a create of an existing
    row, and ``stale_before`` is a before image that differs from the previous after image.
    """
    with_previous = SlicedWindow(changes, ["id"], ["lsn"]).annotate(
        deduplicate_changes(changes).select("id", "lsn", "op", "before", "after"),
        earlier=previous(F.struct("lsn", "op", "after")),
    )
    row_existed = F.coalesce(~is_delete("earlier.op"), F.lit(False))
    requires_row = F.col("op").isin(UPDATE, DELETE)
    finding = (
        F.when(requires_row & ~row_existed, "no_row")
        .when((F.col("op") == CREATE) & row_existed, "double_create")
        .when(
            requires_row & (F.col("before") != F.col("earlier.after")), "stale_before"
        )
    )
    return with_previous.select(
        "id",
        "lsn",
        "op",
        finding.alias("finding"),
        F.col("earlier.lsn").alias("previous_lsn"),
    ).where("finding IS NOT NULL")


def audit_offsets(
    records: DataFrame, log_col: str, block_bits: int = OFFSET_BLOCK_BITS
) -> DataFrame:
    """Count replayed, missing and out-of-order records per partition of each log in ``log_col``.

    Adjacent offsets are compared within blocks of ``2 ** block_bits`` offsets, and then across block
    boundaries, so no task sorts a whole partition.
    """
    partition_cols = [log_col, "record_partition"]
    offsets = records.groupBy(*partition_cols, "record_offset").agg(
        F.count("*").alias("records"), F.max("record_timestamp").alias("sent")
    )
    ranges = offsets.selectExpr(
        *partition_cols,
        f"shiftright(record_offset, {block_bits}) AS block",
        "records",
        "records - 1 AS replays",
        *(f"record_offset AS {bound}_offset" for bound in ("first", "last")),
        *(f"sent AS {bound}_sent" for bound in ("first", "last")),
        *(
            f"0L AS {metric}"
            for metric in ("gaps", "missing", "longest_gap", "out_of_order")
        ),
    )
    return _merge_offset_ranges(
        _merge_offset_ranges(ranges, [*partition_cols, "block"]), partition_cols
    ).drop("first_sent", "last_sent")


def _merge_offset_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each group's audited offset ranges into one, adding gaps and out-of-order records at their boundaries."""
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    boundaries = ranges.withColumns(
        {
            "skipped": F.coalesce(
                F.col("first_offset") - F.lag("last_offset").over(offset_window) - 1,
                F.lit(0),
            ),
            "backwards": F.col("first_sent") < F.lag("last_sent").over(offset_window),
        }
    )
    agg_exprs = [
        "sum(records) AS records",
        "sum(replays) AS replays",
        "min(first_offset) AS first_offset",
        "max(last_offset) AS last_offset",
        "sum(gaps) + count_if(skipped > 0) AS gaps",
        "sum(missing + skipped) AS missing",
        "max(greatest(longest_gap, skipped)) AS longest_gap",
        "sum(out_of_order) + count_if(backwards) AS out_of_order",
        "min_by(first_sent, first_offset) AS first_sent",
        "max_by(last_sent, last_offset) AS last_sent",
    ]
    return boundaries.groupBy(*keys).agg(*map(F.expr, agg_exprs))
