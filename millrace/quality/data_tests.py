"""Data tests: constraints that every row of a table must satisfy. A test passes when it finds no violations."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.measures import FAIL, PASS
from millrace.operators.frames import aggregate_rows, local_frame, union_by_name
from millrace.operators.joins import lookup_join

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class DataTest:
    """Base class for a constraint on one column or nested field. Subclass it to add a test."""

    name: ClassVar[str]
    column: str

    def offenders(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        """Return one row per failure. ``tables`` holds any other tables the test references, keyed by name."""
        raise NotImplementedError

    def failure_count(self) -> Column | None:
        """Return an aggregate that counts failures, or ``None`` if the test cannot share a scan with others."""
        return None

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a flag column that is true for exactly the rows that fail the test."""
        raise NotImplementedError(f"{self.name} cannot be decided row by row")

    @property
    def refers_to(self) -> Sequence[str]:
        """The names of the other tables this test depends on."""
        return ()

    @property
    def column_name(self) -> str:
        """The column name used in reports, without the ``record_value.`` envelope prefix."""
        return self.column.removeprefix("record_value.")


@dataclass(frozen=True)
class NotNull(DataTest):
    """Report rows where the value or one of its parent structs is null."""

    name = "not_null"

    def offenders(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        return df.where(F.isnull(self.column))

    def failure_count(self) -> Column:
        return F.count_if(F.isnull(self.column))

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, F.isnull(self.column))


@dataclass(frozen=True)
class Unique(DataTest):
    """Report duplicate non-null values, with their ``occurrences``."""

    name = "unique"

    def offenders(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        return _count_occurrences(
            df.where(F.isnotnull(self.column)), self.column
        ).where("occurrences > 1")

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        duplicates_df = self.offenders(df).select(
            self.column, F.lit(True).alias(flag_col)
        )
        return lookup_join(df, duplicates_df, [self.column])


@dataclass(frozen=True)
class AcceptedValues(DataTest):
    """Report non-null values that are not in ``values``, with their ``occurrences``."""

    name = "accepted_values"
    values: Sequence

    def offenders(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        return _count_occurrences(
            df.where(~F.col(self.column).isin(*self.values)), self.column
        )

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, ~F.col(self.column).isin(*self.values))


@dataclass(frozen=True)
class Relationship(DataTest):
    """Report rows whose non-null foreign key has no match in ``parent_column`` of the ``parent`` table."""

    name = "relationships"
    parent: str
    parent_column: str

    @property
    def refers_to(self) -> Sequence[str]:
        return (self.parent,)

    def offenders(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        child_df = df.withColumn("_parent", F.col(self.column)).where(
            "_parent IS NOT NULL"
        )
        parent_keys_df = (
            tables[self.parent]
            .select(F.col(self.parent_column).alias("_parent"))
            .distinct()
        )
        return lookup_join(child_df, parent_keys_df, ["_parent"], "left_anti").drop(
            "_parent"
        )


@dataclass(frozen=True)
class NotEmpty(DataTest):
    """Report a single failure row, ``records = 0``, if the table is empty."""

    name = "not_empty"
    column: str = "*"

    def offenders(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        return df.agg(F.count("*").alias("records")).where("records = 0")

    def failure_count(self) -> Column:
        return (F.count("*") == 0).cast("bigint")


def _count_occurrences(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("occurrences"))


class DataTestResult(NamedTuple):
    """The result of running one test on one table."""

    model: str
    column_name: str
    test_name: str
    failures: int
    status: str
    model_rows: int


class DataTestsFailed(Exception):
    """Raised by ``DataTestReport.raise_if_failed`` when at least one data test failed."""


@dataclass(frozen=True)
class DataTestReport:
    """The results of a set of tests, and the row count of each tested table."""

    outcomes: tuple[DataTestResult, ...]
    row_counts: Mapping[str, int]

    @property
    def failed(self) -> list[DataTestResult]:
        """The results of the failed tests."""
        return [result for result in self.outcomes if result.status == FAIL]

    @property
    def passed(self) -> bool:
        """Whether every test passed."""
        return not self.failed

    def raise_if_failed(self) -> None:
        """Raise ``DataTestsFailed`` listing the failed tests, if there are any."""
        if not self.passed:
            labels = (
                f"{result.test_name}({result.model}.{result.column_name})"
                for result in self.failed
            )
            raise DataTestsFailed(", ".join(labels))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per test result."""
        schema = "model string, column_name string, test_name string, failures long, status string, model_rows long"
        return local_frame(spark, self.outcomes, schema)

    def __add__(self, other: DataTestReport) -> DataTestReport:
        return DataTestReport(
            self.outcomes + other.outcomes, {**self.row_counts, **other.row_counts}
        )


def run_tests(
    tables: Tables, tests: Mapping[str, Sequence[DataTest]]
) -> DataTestReport:
    """Run the tests for all tables in a single query, logging failures as warnings."""
    tests = {name: table_tests for name, table_tests in tests.items() if table_tests}
    if not tests:
        return DataTestReport((), {})
    counts_df = union_by_name(
        _count_failures(name, tables, table_tests)
        for name, table_tests in tests.items()
    )
    counts = {(row.model, row.number): row.found for row in counts_df.collect()}
    row_counts = {name: counts[name, 0] for name in tests}
    results = []
    for name, table_tests in tests.items():
        for index, test in enumerate(table_tests, start=1):
            failures = counts[name, index]
            status = FAIL if failures else PASS
            results.append(
                DataTestResult(
                    name,
                    test.column_name,
                    test.name,
                    failures,
                    status,
                    row_counts[name],
                )
            )
            level = logging.WARNING if failures else logging.INFO
            log.log(
                level,
                "%s on %s.%s: %d failures",
                test.name,
                name,
                test.column_name,
                failures,
            )
    return DataTestReport(tuple(results), row_counts)


def _count_failures(name: str, tables: Tables, tests: Sequence[DataTest]) -> DataFrame:
    """Return one failure count per test, numbered from 1, plus the table's row count as number 0."""
    df = tables[name]
    shared_aggs = [{"number": F.lit(0), "found": F.count("*")}]
    count_dfs = []
    for index, test in enumerate(tests, start=1):
        if (count_expr := test.failure_count()) is not None:
            shared_aggs.append({"number": F.lit(index), "found": count_expr})
        else:
            count_dfs.append(
                test.offenders(df, tables).selectExpr(
                    f"{index} AS number", "count(*) AS found"
                )
            )
    return union_by_name([aggregate_rows(df, shared_aggs), *count_dfs]).withColumn(
        "model", F.lit(name)
    )


def with_failed_tests(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Add a ``failed_tests`` array column listing the tests each row fails, such as ``unique(id)``."""
    flagged_df, labels = df, []
    for index, test in enumerate(tests):
        flagged_df = test.mark(flagged_df, f"_failed_{index}")
        labels.append(
            F.when(F.col(f"_failed_{index}"), f"{test.name}({test.column_name})")
        )
    return flagged_df.select(
        *df.columns, F.array_compact(F.array(*labels)).alias("failed_tests")
    )
