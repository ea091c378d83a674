"""Shared fixtures: a local Spark session and the sample data directories under ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from millrace.operators import skew
from millrace.operators.frames import local_frame
from millrace.session import build_session, session_settings
from millrace.sources.storage import table_path
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        # Hundreds of tiny queries run faster without the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory, tiny_dir: str) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), tiny_dir)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(local_frame, spark)


@pytest.fixture
def split_hot_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key thresholds so that small inputs exercise the skew-handling code paths."""
    with session_settings(
        spark, {skew.MIN_BYTES_SETTING: "0", skew.SLICE_ROWS_SETTING: "3"}
    ):
        yield


@pytest.fixture
def source(tmp_path) -> str:
    return str(tmp_path / "source")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def deliver(frame, source):
    """Return a function that appends rows to a source table as a single Parquet file."""

    def append(table, *rows):
        frame(rows, table.schema).coalesce(1).write.parquet(
            table_path(source, table.name), "append"
        )

    return append
