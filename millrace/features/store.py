"""File-based feature store with each view's full history for training and its latest values for serving."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import as_of_join
from millrace.operators.ranking import top_n_per_group
from millrace.sources.storage import read_table, write_table

VALID_FROM = "valid_from"


@dataclass(frozen=True)
class FeatureStore:
    """Stores feature views. Each has the entity key as its first column, ``valid_from``, and one column per feature."""

    spark: SparkSession
    folder: str

    def push(self, view: str, history: DataFrame) -> DataFrame:
        """Overwrite a feature view and return its updated serving table.

        ``history`` must have one row per entity and timestamp. A null timestamp is treated as the latest.
        """
        saved_history = write_table(history, f"{self.folder}/history", view)
        latest = top_n_per_group(
            saved_history,
            saved_history.columns[:1],
            [F.desc_nulls_first(VALID_FROM)],
            1,
            rank="_newest",
        )
        return write_table(latest.drop("_newest"), f"{self.folder}/serving", view)

    def serving(self, view: str) -> DataFrame:
        """Return the latest features for each entity."""
        return read_table(self.spark, f"{self.folder}/serving", view)

    def training_set(self, view: str, events: DataFrame, time_col: str) -> DataFrame:
        """Point-in-time join each event to its entity's features as of ``time_col`` to prevent data leakage."""
        history = read_table(self.spark, f"{self.folder}/history", view)
        return as_of_join(
            events,
            history.withColumn(time_col, F.col(VALID_FROM)),
            history.columns[:1],
            time_col,
        )
