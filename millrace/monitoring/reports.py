"""Storage for the reports and alerts produced by scheduled checks."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from millrace.functions.times import format_path_timestamp
from millrace.sources.exchange import Dataset


@dataclass(frozen=True)
class ReportStore:
    """Stores reports in ``<folder>/<name>`` and alerts in ``<folder>/alerts/<name>``.

    If ``as_of`` is set, each run writes to its own partition, so a rerun overwrites only that run's output.
    """

    folder: str
    as_of: datetime | None = None

    def store(self, name: str, df: DataFrame, format: str = "parquet") -> DataFrame:
        """Overwrite a report and return a DataFrame that reads the stored copy."""
        partition = f"/as_of={format_path_timestamp(self.as_of)}" if self.as_of else ""
        return Dataset(f"{self.folder}/{name}{partition}", format).replace(df)

    def store_with_alerts(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report, and write the rows where ``alert`` is true as JSON for a notifier to consume."""
        stored_df = self.store(name, df)
        self.store(f"alerts/{name}", stored_df.where("alert"), "json")
        return stored_df
