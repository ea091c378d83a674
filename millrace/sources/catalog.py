"""Model materialization in the Spark catalog, and export of catalog tables and views."""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.functions.sql_text import literal, quote
from millrace.operators.frames import local_frame
from millrace.session import run_concurrently, new_checkpoint_dir
from millrace.sources.exchange import Dataset
from millrace.sources.files import COMPRESSION, qualify_path
from millrace.sources.replacement import replace_folder
from millrace.sources.storage import table_path, write_table

log = logging.getLogger(__name__)

VIEW = "view"
TABLE = "table"
EXTERNAL = "external"
EXPORT = "export"
EXTRACT = "extract"
MATERIALIZATIONS = (VIEW, TABLE, EXTERNAL)
# Materializations that never expose partial data to readers, even while being replaced.
PUBLISHED_MATERIALIZATIONS = (TABLE, EXPORT, EXTRACT)
MANIFEST_SCHEMA = "schema_name string, table_name string, file_name string, exported boolean, row_count bigint"

_LAYOUT_PROPERTY = "millrace.layout"


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on ``key``. Identically bucketed tables can be joined and grouped on it without a shuffle."""

    key: str
    count: int


@dataclass(frozen=True)
class Warehouse:
    """Model storage, with data files in ``folder`` and catalog entries in ``database``."""

    spark: SparkSession
    folder: str
    database: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None, database: str) -> Warehouse:
        """Return the warehouse in ``folder``, or an isolated scratch warehouse if no folder is given."""
        if folder:
            return cls(spark, qualify_path(spark, folder), database)
        return cls(
            spark,
            qualify_path(spark, new_checkpoint_dir(spark, database)),
            f"{database}_{uuid.uuid4().hex[:12]}",
        )

    def store(
        self, df: DataFrame, name: str, kind: str, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Materialize a model and read it back. The previous version is replaced only if the write succeeds.

        A ``view`` is a session-scoped temporary view. A ``table`` is a Parquet table registered in the catalog,
        optionally bucketed by ``buckets``. An ``external`` model is a plain Parquet directory, an ``export`` is a
        versioned Parquet directory, and an ``extract`` is a versioned JSON Lines directory.
        """
        if kind == VIEW:
            df.createOrReplaceTempView(quote(name))
        elif kind == TABLE:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote(self.database)} LOCATION {literal(self.folder)}"
            )
            self._store_table(df, name, buckets)
        else:
            return self._dataset(name, kind).replace(df)
        return self.read(name, kind)

    def read(self, name: str, kind: str) -> DataFrame:
        """Read the current version of a materialized model."""
        if kind in (VIEW, TABLE):
            return self.spark.table(quote(name) if kind == VIEW else self._table(name))
        return self._dataset(name, kind).read(self.spark)

    def _dataset(self, name: str, kind: str) -> Dataset:
        if kind not in (EXTERNAL, EXPORT, EXTRACT):
            raise ValueError(
                f"kind must be one of {(*MATERIALIZATIONS, EXPORT, EXTRACT)}, not {kind!r}"
            )
        format = "json" if kind == EXTRACT else "parquet"
        return Dataset(
            f"{self.folder}/{name}.{format}", format, versioned=kind != EXTERNAL
        )

    def _table(self, name: str) -> str:
        return f"{quote(self.database)}.{quote(name)}"

    def _store_table(
        self, df: DataFrame, name: str, buckets: BucketSpec | None
    ) -> None:
        """Write a new build and atomically switch the table's location to it.

        Spark's catalog cannot change the schema or bucketing in the same operation, so a table whose layout changes
        is dropped and recreated, leaving it briefly unavailable.
        """
        table = self._table(name)
        layout = _layout(df.schema, buckets)
        digest = hashlib.sha256(layout.encode()).hexdigest()
        existing_digest = None
        if self.spark.catalog.tableExists(table):
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise FileExistsError(
                    f"{table} is not the output of an earlier run, so it will not be replaced"
                )
            existing_digest = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
            ).get(_LAYOUT_PROPERTY, "")

        def write(folder: str) -> None:
            if not buckets:
                return df.write.parquet(folder, compression=COMPRESSION)
            # Bucketed writes require saveAsTable. The staging table is external, so dropping it keeps its files.
            staging_table = self._table(f"{name}_{uuid.uuid4().hex[:12]}")
            writer = df.repartition(buckets.count, buckets.key).write.bucketBy(
                buckets.count, buckets.key
            )
            writer.sortBy(buckets.key).saveAsTable(
                staging_table, "parquet", path=folder, compression=COMPRESSION
            )
            self.spark.sql(f"DROP TABLE {staging_table}")

        path = literal(
            replace_folder(
                self.spark, table_path(self.folder, name), write, versioned=True
            )
        )
        if existing_digest == digest:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {path}")
            return
        if existing_digest is not None:
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(
            f"CREATE TABLE {table} {layout} LOCATION {path} TBLPROPERTIES ({_LAYOUT_PROPERTY} '{digest}')"
        )


def list_relations(spark: SparkSession, database: str) -> list[str]:
    """List the tables and views in a database, excluding temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {quote(database)}").collect()
    return sorted(row.tableName for row in tables if not row.isTemporary)


def find_relations(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str,
    databases: Sequence[str] | None = None,
) -> list[tuple[str, str]]:
    """Return (schema, name) for each matching table or view. Patterns are case-insensitive and ``%`` is a wildcard."""
    if databases is None:
        databases = [database.name for database in spark.catalog.listDatabases()]
    return [
        (database, name)
        for database in databases
        if _matches_like_pattern(database, schema_pattern)
        for name in list_relations(spark, database)
        if _matches_like_pattern(name, table_pattern)
    ]


def export_relations(
    spark: SparkSession,
    folder: str,
    schema_pattern: str = "%",
    table_pattern: str = "%",
    enabled: bool = True,
    databases: Sequence[str] | None = None,
) -> DataFrame:
    """Write each matching relation to ``<folder>/<name>.parquet`` and return a manifest of the exports.

    ``enabled=False`` is a dry run that only logs the exports. ``databases`` limits which databases are searched.
    """
    relations = find_relations(spark, schema_pattern, table_pattern, databases)
    duplicates = [
        name
        for name, count in Counter(name for _, name in relations).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(
            f"these names occur in several schemas and would overwrite each other: {duplicates}"
        )

    def export(relation: tuple[str, str]) -> tuple:
        database, name = relation
        log.info(
            "export %s.%s to %s%s",
            database,
            name,
            table_path(folder, name),
            "" if enabled else " (disabled)",
        )
        row_count = None
        if enabled:
            row_count = write_table(
                spark.table(f"{quote(database)}.{quote(name)}"), folder, name
            ).count()
        return database, name, f"{name}.parquet", enabled, row_count

    return local_frame(
        spark, run_concurrently(spark, export, relations), MANIFEST_SCHEMA
    )


def _layout(schema: StructType, buckets: BucketSpec | None) -> str:
    """Build the schema, format and bucketing clauses of a ``CREATE TABLE`` statement."""
    ddl = f"({schema.toNullable().toDDL()}) USING parquet"
    if buckets:
        ddl += f" CLUSTERED BY ({quote(buckets.key)}) SORTED BY ({quote(buckets.key)}) INTO {buckets.count} BUCKETS"
    return ddl


def _matches_like_pattern(name: str, pattern: str) -> bool:
    return (
        re.fullmatch(".*".join(map(re.escape, pattern.split("%"))), name, re.IGNORECASE)
        is not None
    )
