"""A versioned commit log that tracks a table's active data directories."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from millrace.sources import files

LOG_FOLDER = "_commits"


class CommitConflictError(Exception):
    """Raised when a concurrent writer has made a conflicting commit. No changes were applied."""


@dataclass(frozen=True)
class CommitLog:
    """Small, immutable JSON records in ``<table>/_commits``, with consecutive versions starting at 1.

    Writers use optimistic concurrency: they stage their data and then claim the next version. The claim either
    succeeds atomically or fails because another writer committed first, so a crashed writer leaves no stale locks.
    """

    spark: SparkSession
    table: str

    def last(self) -> tuple[int, dict]:
        """Return the latest version and its record, or ``(0, {})`` if the log is empty."""
        # Exponential search takes only a few requests, whereas a listing grows with the table's history.
        low, high = 0, 1
        while files.exists(self.spark, self._path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if files.exists(self.spark, self._path(mid)) else (low, mid)
            )
        return low, self._read(low) if low else {}

    def records(self, after: int = 0) -> list[dict]:
        """Return all records with a version greater than ``after``, oldest first."""
        return [self._read(version) for version in range(after + 1, self.last()[0] + 1)]

    def claim(self, version: int, record: dict) -> bool:
        """Commit ``record`` as ``version`` (last seen + 1). Return False if another writer committed it first."""
        return files.create_if_absent(
            self.spark, self._path(version), json.dumps(record)
        )

    def _read(self, version: int) -> dict:
        return json.loads(files.read_text(self.spark, self._path(version)))

    def _path(self, version: int) -> str:
        return f"{self.table}/{LOG_FOLDER}/{version:012d}.json"
