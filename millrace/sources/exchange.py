"""Lossless conversion of tables between file formats."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources.files import (
    COMPRESSION,
    exists,
    qualify_path,
    read_text,
    write_text,
)
from millrace.sources.replacement import resolve_current_build, replace_folder
from millrace.sources.storage import read_path

SCHEMA_FILE = "_schema.json"

# Spark's default timestamp formats only have millisecond precision.
MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# CSV with a header row, quotes escaped by doubling, literal backslashes and no whitespace trimming.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
FORMAT_OPTIONS = {
    "parquet": {"compression": COMPRESSION},
    "json": {
        **MICROSECOND_TIMESTAMP_FORMATS,
        "mode": "FAILFAST",
        "ignoreNullFields": False,
    },
    "csv": {
        **MICROSECOND_TIMESTAMP_FORMATS,
        **CSV_DIALECT,
        "mode": "FAILFAST",
        "multiLine": True,
    },
}


@dataclass(frozen=True)
class Dataset:
    """A file-based dataset. CSV cannot distinguish nulls from empty strings; the other formats are lossless.

    A ``versioned`` dataset can be read while it is being replaced; see ``replace_folder``.
    """

    path: str
    format: str = "parquet"
    versioned: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current version, using the sidecar schema file if present."""
        if self.format == "parquet":
            return read_path(spark, self.path)
        build_path = resolve_current_build(spark, self.path)
        schema = None
        if exists(spark, f"{build_path}/{SCHEMA_FILE}"):
            schema = StructType.fromJson(
                json.loads(read_text(spark, f"{build_path}/{SCHEMA_FILE}"))
            )
        return self._load(spark, build_path, schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the dataset with ``df`` and read it back. The previous data is preserved on failure.

        JSON and CSV output includes a sidecar schema file.
        """
        spark = df.sparkSession

        def write(folder: str) -> None:
            df.write.format(self.format).options(
                **FORMAT_OPTIONS.get(self.format, {})
            ).save(folder)
            if self.format in ("json", "csv"):
                write_text(spark, f"{folder}/{SCHEMA_FILE}", df.schema.json())

        return self._load(
            spark, replace_folder(spark, self.path, write, self.versioned), df.schema
        )

    def _load(
        self, spark: SparkSession, folder: str, schema: StructType | None
    ) -> DataFrame:
        return spark.read.load(
            folder, self.format, schema, **FORMAT_OPTIONS.get(self.format, {})
        )


def copy_table(
    spark: SparkSession,
    source: Dataset,
    target: Dataset,
    staging: Dataset | None = None,
) -> DataFrame:
    """Overwrite ``target`` with a copy of ``source``, optionally via a ``staging`` extract, and read it back."""
    paths = sorted(
        qualify_path(spark, dataset.path) + "/"
        for dataset in (source, staging, target)
        if dataset
    )
    if any(
        next_path.startswith(path)
        for path, next_path in zip(paths, paths[1:], strict=False)
    ):
        raise ValueError("source, extract and target must not lie inside one another")
    df = source.read(spark)
    return target.replace(staging.replace(df) if staging else df)
