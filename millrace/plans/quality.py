"""Jobs that run data tests and quality checks on tables.

The database-wide jobs accept a directory, ``catalog:<database>`` or a JDBC URL as ``data_dir``; if ``tables`` is empty,
they check every table at that location. Pass the database user and password in ``properties``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.measures import verdict
from millrace.functions.times import timestamp_literal
from millrace.ingest.inference import get_string_columns
from millrace.models.commerce import ORDER_STATUSES, PAYMENT_METHODS
from millrace.operators.frames import local_frame, union_by_name, union_with_label
from millrace.quality import checks, metrics, results, sweeps
from millrace.quality.checks import LOWER_CASE_WORD, MIN_DEPENDENCE, VALUE_RANGE, Check
from millrace.quality.data_tests import AcceptedValues, NotNull, Relationship, Unique
from millrace.quality.footers import count_non_nulls
from millrace.session import run_concurrently, new_checkpoint_dir
from millrace.sources.databases import open_database, read_tables
from millrace.sources.storage import read_table, write_table
from millrace.sources.tables import (
    NUMERIC_FEATURES,
    PAYMENT_CHANGES,
    RAW_ORDERS,
    RAW_PAYMENTS,
    SHOP_TABLE_NAMES,
    SHOP_TABLES,
    TEXT_FEATURES,
    USER_CHANGES,
    read_all_columns,
)

log = logging.getLogger(__name__)

# Extracts expected from the shop. A missing extract is reported as an error in the results.
EXPECTED_EXTRACTS = ("raw_refunds", *SHOP_TABLE_NAMES)


def null_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed CDC records in which a required field of the after image is null."""
    required_fields = {
        USER_CHANGES: ("after.id", "after.name"),
        PAYMENT_CHANGES: ("after.user_id", "after.amount"),
    }
    record_columns = ("record_partition", "record_offset", "record_value.op")
    violations = {}
    for table, fields in required_fields.items():
        df = table.read(spark, data_dir)
        field_violations = {
            field: NotNull(f"record_value.{field}")
            .offenders(df)
            .select(*record_columns)
            for field in fields
        }
        violations[table.name] = union_with_label(field_violations, "field")
    return union_with_label(violations, "table_name")


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate IDs in each raw shop table."""
    duplicates = {
        table.name: Unique("id").offenders(table.read(spark, data_dir))
        for table in SHOP_TABLES
    }
    return union_with_label(duplicates, "table_name")


def unlisted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order statuses and payment methods that are not among the accepted values."""
    tests = {
        RAW_ORDERS: AcceptedValues("status", ORDER_STATUSES),
        RAW_PAYMENTS: AcceptedValues("payment_method", PAYMENT_METHODS),
    }
    return union_by_name(
        test.offenders(table.read(spark, data_dir))
        .select(F.lit(table.name), F.lit(test.column), "*")
        .toDF("table_name", "column_name", "bad_value", "occurrences")
        for table, test in tests.items()
    )


def missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List referential integrity violations: orders with unknown customers and payments for unknown orders."""
    table_dfs = {table.name: table.read(spark, data_dir) for table in SHOP_TABLES}
    tests = {
        "raw_orders": Relationship("user_id", "raw_customers", "id"),
        "raw_payments": Relationship("order_id", "raw_orders", "id"),
    }
    violations = {
        name: test.offenders(table_dfs[name].select("id", test.column), table_dfs).toDF(
            "id", "missing_key"
        )
        for name, test in tests.items()
    }
    return union_with_label(violations, "table_name")


def empty_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = SHOP_TABLE_NAMES
) -> DataFrame:
    """Check that each table is non-empty and return its row count. For Parquet tables, only the footers are read."""
    table_dfs = _tables(spark, data_dir, tables)
    row_counts = run_concurrently(
        spark, lambda name: (name, count_non_nulls(table_dfs[name])[0]), table_dfs
    )
    counts_df = local_frame(spark, row_counts, "table_name string, records bigint")
    return counts_df.withColumn("status", verdict(F.col("records") > 0))


def check_suite(
    spark: SparkSession, data_dir: str, suite: Sequence[Check] | None = None
) -> DataFrame:
    """Run ``suite``, or the default checks, on the payment CDC envelopes that have an after image."""
    default_suite = [
        checks.exists("after.amount", name="amount_exists"),
        checks.exists("after.currency", name="currency_exists"),
        checks.completeness("after.user_id", name="user_complete"),
        checks.in_range("after.amount", *VALUE_RANGE, name="amount_range"),
        checks.matches("after.id", "[0-9a-f]{32}", name="id_pattern"),
        checks.custom("amount_mean", F.avg("after.amount"), *VALUE_RANGE),
    ]
    envelopes = (
        read_all_columns(spark, data_dir, PAYMENT_CHANGES.name)
        .select("record_value.*")
        .where("after IS NOT NULL")
    )
    return checks.run_checks(
        envelopes, default_suite if suite is None else suite
    ).select("check_name", "metric", "status")


def check_completeness(
    spark: SparkSession, data_dir: str, table: str = "predictions"
) -> DataFrame:
    """Check that no column of a table has nulls."""
    return _check_columns(read_table(spark, data_dir, table), checks.completeness)


def check_range(
    spark: SparkSession,
    data_dir: str,
    table: str = "predictions",
    low: float = VALUE_RANGE[0],
    high: float = VALUE_RANGE[1],
) -> DataFrame:
    """Check that all values of each numeric column lie within bounds."""
    return _check_columns(
        read_table(spark, data_dir, table),
        lambda name: checks.in_range(name, low, high),
    )


def check_regex(
    spark: SparkSession,
    data_dir: str,
    table: str = "predictions",
    pattern: str = LOWER_CASE_WORD,
) -> DataFrame:
    """Check that all values of each string column match a regex."""
    return _check_columns(
        read_table(spark, data_dir, table), lambda name: checks.matches(name, pattern)
    )


def check_approx_unique(
    spark: SparkSession,
    data_dir: str,
    table: str = "member_sheet",
    min_share: float = checks.MIN_UNIQUENESS,
) -> DataFrame:
    """Check which columns are nearly unique, using approximate distinct counts to avoid a shuffle."""
    df = read_table(spark, data_dir, table)
    passed = F.try_divide("distinct_estimate", "non_null") >= min_share
    return metrics.distinct_estimates(df, df.columns).withColumn(
        "status", verdict(passed)
    )


def check_cardinality(
    spark: SparkSession,
    data_dir: str,
    table: str = "predictions",
    bounds: Sequence[int] = checks.CARDINALITY_RANGE,
) -> DataFrame:
    """Check that each column's exact distinct count lies within bounds."""
    df = read_table(spark, data_dir, table)
    status = verdict(F.col("distinct_values").between(*bounds)).alias("status")
    return metrics.distributions(df, df.columns).select(
        "column_name", "distinct_values", status
    )


def check_entropy(
    spark: SparkSession,
    data_dir: str,
    table: str = "member_sheet",
    bounds: Sequence[float] = checks.ENTROPY_RANGE,
) -> DataFrame:
    """Check that each string column's entropy lies within bounds."""
    df = read_table(spark, data_dir, table)
    status = verdict(F.col("entropy").between(*bounds))
    return metrics.distributions(df, get_string_columns(df)).withColumn(
        "status", status
    )


def check_mutual_information(
    spark: SparkSession,
    data_dir: str,
    table: str = "predictions",
    columns: Sequence[str] = (
        *TEXT_FEATURES,
        "model_name",
        "model_version",
        "prediction",
        "txn_count",
        "user_id",
    ),
    at_least: float = MIN_DEPENDENCE,
) -> DataFrame:
    """Check that the mutual information of every column pair meets the ``at_least`` threshold."""
    metrics_df = metrics.mutual_information(
        read_table(spark, data_dir, table), list(combinations(sorted(columns), 2))
    )
    return metrics_df.withColumn(
        "status", verdict(F.col("mutual_information") >= at_least)
    )


def check_correlation(
    spark: SparkSession,
    data_dir: str,
    table: str = "predictions",
    columns: Sequence[str] = (*NUMERIC_FEATURES, "prediction", "score"),
    at_least: float = MIN_DEPENDENCE,
) -> DataFrame:
    """Check that the correlation of every numeric column pair meets the ``at_least`` threshold."""
    metrics_df = metrics.correlations(
        read_table(spark, data_dir, table), list(combinations(sorted(columns), 2))
    )
    return metrics_df.withColumn("status", verdict(F.col("correlation") >= at_least))


def check_all_tables(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    tables: Sequence[str] = EXPECTED_EXTRACTS,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the standard suite on each table, continuing on read errors, and append the results to the history."""
    results_df = sweeps.check_tables(open_database(spark, data_dir, properties), tables)
    stored_df = _get_result_store(spark, results_dir).append(
        results.PER_CHECK, results.stamped(results_df).coalesce(1)
    )
    return stored_df.select(
        "table_name", "column_name", "check_name", "metric", "status", "message"
    )


def expectation_sweep(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    tables: Sequence[str] = (*SHOP_TABLE_NAMES, "predictions"),
    low: float = VALUE_RANGE[0],
    high: float = VALUE_RANGE[1],
    pattern: str = LOWER_CASE_WORD,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate existence, not-null, range and regex expectations on every column, and log each table's status."""
    table_dfs = _tables(spark, data_dir, tables, properties)
    table_results = {
        name: sweeps.expectations(df, low, high, pattern)
        for name, df in table_dfs.items()
    }
    stored_df = write_table(
        union_with_label(table_results, "table_name"),
        report_dir or new_checkpoint_dir(spark, "reports"),
        "expectations",
    )
    for summary in sweeps.table_verdicts(stored_df).collect():
        level = logging.WARNING if summary.failed else logging.INFO
        log.log(
            level,
            "%s: %s, %d of %d unmet",
            summary.table_name,
            summary.status,
            summary.failed,
            summary.checks,
        )
    return stored_df


def completeness_sweep(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    tables: Sequence[str] = (
        *SHOP_TABLE_NAMES,
        "member_sheet",
        "predictions",
        "ground_truth",
    ),
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Check that no column has nulls, and append one JSON document per table in a single commit."""
    table_dfs = _tables(spark, data_dir, tables, properties)
    summaries = dict(
        zip(
            table_dfs,
            run_concurrently(spark, sweeps.completeness_summary, table_dfs.values()),
            strict=True,
        )
    )
    results_df = union_with_label(summaries, "table_name").withColumn(
        "run_ts", timestamp_literal(datetime.now(UTC))
    )
    return (
        _get_result_store(spark, results_dir)
        .append(results.COMPLETENESS, results_df)
        .drop("run_ts")
    )


def _check_columns(df: DataFrame, check_factory: Callable[[str], Check]) -> DataFrame:
    return checks.run_checks(df, [check_factory(name) for name in df.columns]).select(
        "column_name", "metric", "status"
    )


def _tables(
    spark: SparkSession,
    location: str,
    table_names: Sequence[str],
    properties: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    return read_tables(open_database(spark, location, properties), table_names)


def _get_result_store(
    spark: SparkSession, results_dir: str | None
) -> results.ResultStore:
    return results.ResultStore(
        spark, results_dir or new_checkpoint_dir(spark, "results")
    )
