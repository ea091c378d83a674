"""Mirror every table of a database schema from its CDC topics, without declaring columns in advance."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.json_values import extract_object_as_map, with_typed_object
from millrace.operators.changelog import DELETE, OPERATIONS
from millrace.operators.frames import local_frame, union_by_name
from millrace.operators.ranking import newest_per_group
from millrace.session import run_concurrently
from millrace.sources.batches import CommitStore
from millrace.sources.files import list_names
from millrace.sources.merge_table import MergeTable
from millrace.sources.storage import scratch
from millrace.streaming.live_table import LiveTable

log = logging.getLogger(__name__)

_ENVELOPE_SCHEMA = "op string, before struct<id string>, after struct<id string>, source struct<lsn bigint>"
# Escaped field names never start with an underscore, so they cannot collide with these metadata columns.
_STATE_SCHEMA = (
    "_id string, _lsn bigint, _partition int, _offset bigint, _deleted boolean"
)


class SchemaMirror:
    """Maintains one merge table per source table in ``folder``, with a string column for every field seen so far.

    Parquet and file systems restrict names and may be case-insensitive, so stored names are escaped: any byte other
    than a lowercase letter, a digit or a non-leading underscore is written as ``~`` followed by two hex digits.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def follow(self, messages: DataFrame, topic_prefix: str) -> LiveTable:
        """Mirror a stream of ``<topic_prefix><table>`` topics. Each table commits its part of a batch independently."""
        return LiveTable(
            _parse_changes(messages, topic_prefix),
            self._folder,
            self._apply,
            lambda batch_id: False,
            self.cells,
        )

    def read(self, table: str) -> DataFrame:
        """Return the current rows of a table, with escaped column names and the row id in ``_id``."""
        df = self._table(table).read()
        return df.where("NOT _deleted").select(
            "_id", *(name for name in df.columns if name[0] != "_")
        )

    def cells(self) -> DataFrame:
        """Return the non-null cells of all tables as ``table_name``, ``row_id``, ``column_name`` and ``cell``."""

        def unpivot_table(table: str) -> DataFrame:
            df = self.read(table)
            map_args = [
                arg
                for name in df.columns[1:]
                for arg in (F.lit(_unescape_name(name)), F.col(name))
            ]
            return df.select(
                F.lit(table), "_id", F.explode(F.create_map(*map_args))
            ).toDF(*empty_df.columns)

        empty_df = local_frame(
            self._spark,
            [],
            "table_name string, row_id string, column_name string, cell string",
        )
        tables = map(_unescape_name, list_names(self._spark, self._folder))
        return union_by_name(
            [empty_df, *run_concurrently(self._spark, unpivot_table, tables)]
        ).where("cell IS NOT NULL")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch(self._spark) as materialize:
            self._merge(materialize(batch_df, "table_hash"), batch_id)

    def _merge(self, staged_df: DataFrame, batch_id: int) -> None:
        by_table = staged_df.selectExpr(
            "table_name", "_id", "posexplode_outer(map_keys(cells))"
        ).groupBy("table_name")
        table_summaries = by_table.agg(
            F.collect_set("col"), F.expr("count_if(_id IS NULL)")
        ).collect()
        num_ignored = sum(count for _, _, count in table_summaries)
        log.log(
            logging.WARNING if num_ignored else logging.INFO,
            "batch %d: ignored %d messages",
            batch_id,
            num_ignored,
        )

        def upsert_table(table: str, fields: Sequence[str]) -> None:
            target = self._table(table, fields)
            changes = staged_df.where(
                (F.col("table_hash") == F.xxhash64(F.lit(table)))
                & (F.col("table_name") == table)
            )
            columns = (
                (
                    F.col(name)
                    if name[0] == "_"
                    else F.try_element_at("cells", F.lit(_unescape_name(name))).alias(
                        name
                    )
                )
                for name in target.schema.names
            )
            target.merge(changes.where("_id IS NOT NULL").select(*columns), batch_id)

        run_concurrently(
            self._spark, lambda row: upsert_table(*row[:2]), table_summaries
        )

    def _table(self, table: str, new_fields: Sequence[str] = ()) -> MergeTable:
        folder = f"{self._folder}/{_escape_name(table)}"
        schema = StructType.fromDDL(_STATE_SCHEMA)
        paths = CommitStore(self._spark, folder).paths().values()
        existing_columns = (
            self._spark.read.parquet(*paths, mergeSchema=True).columns if paths else []
        )
        for name in sorted(
            {*existing_columns, *map(_escape_name, new_fields)} - set(schema.names)
        ):
            schema.add(name, "string")
        return MergeTable(
            self._spark, folder, schema, _get_latest_changes, key="_id", in_ranges=False
        )


def _parse_changes(messages: DataFrame, topic_prefix: str) -> DataFrame:
    """Parse messages into change records with string-valued ``cells``. ``_id`` is null for non-change messages."""
    parsed_df = with_typed_object(
        messages,
        "record_value",
        StructType.fromDDL(_ENVELOPE_SCHEMA),
        "sent",
        variant="_sent",
    )
    is_delete = F.col("sent.op") == DELETE
    row_id = F.when(is_delete, F.col("sent.before.id")).when(
        F.col("sent.op").isin(*OPERATIONS), F.col("sent.after.id")
    )
    cells = extract_object_as_map(messages.sparkSession, F.col("record_value"), "after")
    table = F.substr("topic", F.lit(len(topic_prefix) + 1))
    return parsed_df.select(
        table.alias("table_name"),
        row_id.alias("_id"),
        F.col("sent.source.lsn").alias("_lsn"),
        F.col("record_partition").alias("_partition"),
        F.col("record_offset").alias("_offset"),
        is_delete.alias("_deleted"),
        F.when(row_id.isNotNull() & ~is_delete, cells).alias("cells"),
        F.xxhash64(table).alias("table_hash"),
    )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return newest_per_group(changes, ["_id"], ["_lsn", "_partition", "_offset"])


def _escape_name(name: str) -> str:
    return (
        re.sub(
            rb"\A_|[^a-z0-9_]", lambda match: b"~%02x" % ord(match[0]), name.encode()
        ).decode()
        or "~"
    )


def _unescape_name(name: str) -> str:
    return re.sub(
        rb"~(..)?",
        lambda match: bytes.fromhex((match[1] or b"").decode()),
        name.encode(),
    ).decode()
