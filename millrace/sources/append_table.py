"""An append-only Parquet table with atomic batch writes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.sql_text import quote
from millrace.sources.batches import list_committed_batch_paths, publish, read_batches
from millrace.sources.storage import table_path


class AppendError(Exception):
    """Raised when a batch is rejected or cannot be written. The table is left unchanged."""


@dataclass(frozen=True)
class AppendTable:
    """The append-only table ``name`` in ``folder``. ``columns`` maps names to Spark types, defaulting to string."""

    spark: SparkSession
    folder: str
    name: str
    columns: Mapping[str, str | None]

    def append(self, df: DataFrame) -> None:
        """Append ``df`` atomically, creating the table if it does not exist."""
        if not self.name or not self.columns:
            raise AppendError("a table needs a name and at least one column")
        path = table_path(self.folder, self.name)
        try:
            batch_df = df.select(
                *(
                    F.col(quote(name)).cast(dtype or "string")
                    for name, dtype in self.columns.items()
                )
            )
            if batch_df.isEmpty():
                raise AppendError(f"the batch for {self.name} has no rows")
            committed_paths = list_committed_batch_paths(self.spark, path)
            if (
                committed_paths
                and self.spark.read.parquet(committed_paths[0]).dtypes
                != batch_df.dtypes
            ):
                raise AppendError(f"{self.name} was created with other columns")
            publish(batch_df, path)
        except (PySparkException, Py4JJavaError, OSError) as error:
            raise AppendError(f"nothing was appended to {self.name}") from error

    def read(self) -> DataFrame:
        """Read all committed batches."""
        schema = ", ".join(
            f"{quote(name)} {dtype or 'string'}" for name, dtype in self.columns.items()
        )
        return read_batches(self.spark, table_path(self.folder, self.name), schema)
