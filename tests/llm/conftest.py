"""Fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import session_settings
from tests.llm.samples import CONFLICTING_COLUMNS, DOCS_SCHEMA


@pytest.fixture
def corpus(frame: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Return a DataFrame factory that adds extra columns whose names collide with those the operators use."""

    def build_corpus(rows: Sequence[Sequence], schema: str = DOCS_SCHEMA) -> DataFrame:
        return frame(rows, schema).withColumns(
            {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
        )

    return build_corpus


@pytest.fixture
def rows_per_task(split_hot_keys: None) -> Callable[[DataFrame], list[int]]:
    """Return a function that counts rows per output partition, with hot keys split and AQE coalescing disabled."""

    def count_partition_rows(df: DataFrame) -> list[int]:
        with session_settings(
            df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()[
                "task"
            ]
        return partition_ids.value_counts().field("counts").to_pylist()

    return count_partition_rows
