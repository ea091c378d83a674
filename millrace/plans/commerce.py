"""Jobs that build and test the commerce models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.measures import FAIL, PASS, SKIPPED
from millrace.models import commerce
from millrace.models.bucketed_orders import BucketedOrders
from millrace.models.build import BuildResult, Model, build_models
from millrace.models.commerce import PAYMENT_METHODS
from millrace.operators.frames import (
    SPLIT_BYTES,
    estimate_input_bytes,
    local_frame,
    union_with_label,
)
from millrace.session import run_concurrently
from millrace.sources.catalog import MATERIALIZATIONS, TABLE, Warehouse
from millrace.sources.tables import RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS, SHOP_TABLES


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw customers, renaming the key column."""
    return commerce.staged_customers(RAW_CUSTOMERS.read(spark, data_dir))


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw orders, renaming the key columns."""
    return commerce.staged_orders(RAW_ORDERS.read(spark, data_dir))


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw payments, renaming the key column and converting amounts to major currency units."""
    return commerce.staged_payments(RAW_PAYMENTS.read(spark, data_dir))


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's first order date, latest order date and order count."""
    return commerce.aggregate_customer_orders(stg_orders(spark, data_dir))


def customer_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the payments per customer."""
    return commerce.aggregate_customer_payments(
        stg_orders(spark, data_dir), stg_payments(spark, data_dir)
    )


def order_payment_pivot(
    spark: SparkSession, data_dir: str, methods: Sequence[str] = PAYMENT_METHODS
) -> DataFrame:
    """Sum each order's payments per method and in total."""
    return commerce.order_amounts(
        stg_payments(spark, data_dir), methods
    ).withColumnRenamed("amount", "total_amount")


def customers_mart(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    database: str = "commerce",
) -> DataFrame:
    """Build, write and test the customers mart: order history and lifetime value."""
    return _build_mart(
        spark, data_dir, commerce.CUSTOMERS, Warehouse.at(spark, target_dir, database)
    )


def orders_mart(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    database: str = "commerce",
    methods: Sequence[str] = PAYMENT_METHODS,
) -> DataFrame:
    """Build, write and test the orders mart: the amount paid per method and in total."""
    return _build_mart(
        spark,
        data_dir,
        commerce.make_orders_model(methods),
        Warehouse.at(spark, target_dir, database),
    )


def orders_mart_bucketed(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    database: str = "commerce",
    methods: Sequence[str] = PAYMENT_METHODS,
    buckets: int | None = None,
    restage: Sequence[str] = ("orders", "payments"),
) -> DataFrame:
    """Stage orders and payments bucketed by order id, and build the orders mart without a shuffle.

    A later run can ``restage`` only the side that has changed, provided it uses the same number of ``buckets``. The
    default bucket count is a power of two based on the input size.
    """
    orders_df = stg_orders(spark, data_dir)
    payments_df = stg_payments(spark, data_dir)
    num_splits = max(
        (estimate_input_bytes(orders_df) + estimate_input_bytes(payments_df))
        // SPLIT_BYTES,
        spark.sparkContext.defaultParallelism,
    )
    bucketed = BucketedOrders(
        Warehouse.at(spark, target_dir, database),
        buckets or 1 << (num_splits - 1).bit_length(),
    )
    writers = {
        "orders": lambda: bucketed.store_orders(orders_df),
        "payments": lambda: bucketed.store_payments(payments_df),
    }
    run_concurrently(spark, lambda side: writers[side](), restage)
    return bucketed.warehouse.store(bucketed.mart(methods), "orders", TABLE)


def commerce_build(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    database: str = "commerce",
    strict: bool = False,
) -> DataFrame:
    """Build all five models and report their twenty test results. With ``strict``, a failed test raises an error."""
    sources = {table.name: table.read(spark, data_dir) for table in SHOP_TABLES}
    report = build_models(
        commerce.get_model_layers(), sources, Warehouse.at(spark, target_dir, database)
    ).report
    if strict:
        report.raise_if_failed()
    return report.to_frame(spark)


def commerce_gated_build(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    database: str = "commerce",
) -> DataFrame:
    """Build only the marts whose inputs pass their tests, then filter out invalid rows and rebuild."""
    warehouse = Warehouse.at(spark, target_dir, database)
    sources = {table.name: table.read(spark, data_dir) for table in SHOP_TABLES}
    initial_build = build_models(
        commerce.get_model_layers(), sources, warehouse, gated=True
    )
    rebuild = build_models(
        commerce.get_model_layers(),
        commerce.filter_valid_sources(sources, warehouse),
        warehouse,
        gated=True,
    )
    rows = [
        (attempt, *status)
        for attempt, build in ((1, initial_build), (2, rebuild))
        for status in _get_model_statuses(build)
    ]
    return local_frame(
        spark,
        rows,
        "attempt int, model string, status string, model_rows bigint, failed_tests int",
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile lifetime values in the customers mart with payments received, breaking down any discrepancy."""
    staged_dfs = (
        stage_fn(spark, data_dir)
        for stage_fn in (stg_customers, stg_orders, stg_payments)
    )
    return commerce.reconcile_payments(*staged_dfs)


def materialize(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    database: str = "commerce",
    kinds: Sequence[str] = MATERIALIZATIONS,
) -> DataFrame:
    """Materialize the staged payments as ``stg_payments_<kind>`` for each of ``kinds``, and return their union."""
    warehouse = Warehouse.at(spark, target_dir, database)
    payments_df = stg_payments(spark, data_dir)
    materialized_dfs = run_concurrently(
        spark,
        lambda kind: warehouse.store(payments_df, f"stg_payments_{kind}", kind),
        kinds,
    )
    return union_with_label(dict(zip(kinds, materialized_dfs, strict=True)), "kind")


def _build_mart(
    spark: SparkSession, data_dir: str, mart: Model, warehouse: Warehouse
) -> DataFrame:
    """Build one mart and its upstream staging views, running only the mart's tests."""
    views = [
        replace(model, tests=())
        for model in commerce.STAGING
        if model.name in mart.inputs
    ]
    source_names = {name for view in views for name in view.inputs}
    sources = {
        table.name: table.read(spark, data_dir)
        for table in SHOP_TABLES
        if table.name in source_names
    }
    return build_models([views, [mart]], sources, warehouse).models[mart.name]


def _get_model_statuses(build: BuildResult) -> list[tuple]:
    failure_counts = Counter(outcome.model for outcome in build.report.failed)
    row_counts = build.report.row_counts
    built_statuses = [
        (name, FAIL if failure_counts[name] else PASS, row_count, failure_counts[name])
        for name, row_count in row_counts.items()
    ]
    return built_statuses + [(name, SKIPPED, None, None) for name in build.skipped]
