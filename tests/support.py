"""Shared test helpers, including assertions that compare Spark results with DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

NOON = datetime(2024, 1, 1, 12)
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, optionally selecting only ``columns``."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicate counts, within floating-point tolerance."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_approx_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(df.collect(), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan without truncation."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Capture I/O and shuffle metrics for the Spark stages that run inside the block.

    On exit, the yielded counter holds the ``read``, ``written`` and ``shuffled`` row counts, and ``shuffled_bytes``.
    """
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    first_stage_id = run_marker_stage() + 1
    yield metrics
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, run_marker_stage()),
    )
    for stage in map(context.statusStore().lastStageAttempt, stage_ids):
        metrics.update(
            read=stage.inputRecords(),
            written=stage.outputRecords(),
            shuffled=stage.shuffleWriteRecords(),
        )
        metrics.update(shuffled_bytes=stage.shuffleWriteBytes())


@contextmanager
def stopping(owner: type, method: str, after: bool = False) -> Iterator[None]:
    """Simulate a writer crash by patching ``method`` to raise ``OSError``, running it first if ``after`` is set."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        yield


def failing_rows(spark: SparkSession) -> DataFrame:
    """Return a DataFrame whose last partition raises an error when evaluated."""
    return spark.range(0, 40, numPartitions=4).selectExpr(
        "id", "IF(id = 39, raise_error('no'), 'fine') AS note"
    )


def prediction(identity: int, ts: datetime = NOON, score: float | None = 0.5) -> tuple:
    return (
        identity,
        "model",
        "v1",
        ts,
        "ann",
        1.0,
        1,
        1,
        1.0,
        "web",
        "mobile",
        "north",
        score,
        1,
    )


def change(lsn: int, op: str, row: dict, sent: int = 0) -> tuple:
    """Build a raw CDC record whose offset equals its log sequence number (LSN)."""
    envelope = {
        "before": None,
        "after": None,
        "source": {"lsn": lsn, "ts_ms": sent},
        "op": op,
    }
    return lsn, 0, sent, None, {**envelope, "before" if op == "d" else "after": row}


def user(identity: str, name: str | None) -> dict:
    return {"id": identity, "name": name}


def payment(identity: str, user_id: str | None, amount: float | None) -> dict:
    return {"id": identity, "user_id": user_id, "amount": amount}


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, value) if not isinstance(value, float) else (True, None)
            for value in row
        ]
        rounded_floats = [
            f"{value + 0.0:.5e}" if isinstance(value, float) else "" for value in row
        ]
        return exact_values, rounded_floats

    return sorted(rows, key=sort_key)


def _approx_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
