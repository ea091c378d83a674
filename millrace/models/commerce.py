"""Commerce staging views, marts and their data tests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.measures import total
from millrace.models.build import Model
from millrace.operators.joins import lookup_join
from millrace.quality.data_tests import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    with_failed_tests,
)
from millrace.session import run_concurrently
from millrace.sources.catalog import TABLE, VIEW, Warehouse
from millrace.sources.storage import write_table

# Accepted values for order status and payment method.
ORDER_STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")
MONEY_TYPE = "decimal(18,2)"


def staged_customers(raw: DataFrame) -> DataFrame:
    """Stage raw customers, renaming the key to ``customer_id``."""
    return raw.selectExpr("id AS customer_id", "first_name", "last_name")


def staged_orders(raw: DataFrame) -> DataFrame:
    """Stage raw orders, renaming the keys to ``order_id`` and ``customer_id``."""
    return raw.selectExpr(
        "id AS order_id", "user_id AS customer_id", "order_date", "status"
    )


def staged_payments(raw: DataFrame) -> DataFrame:
    """Stage raw payments, renaming the key to ``payment_id`` and converting cents to decimal currency units."""
    return raw.selectExpr(
        "id AS payment_id",
        "order_id",
        "payment_method",
        f"CAST(amount * 0.01 AS {MONEY_TYPE}) amount",
    )


def aggregate_customer_orders(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each customer's first and latest order dates, order count and any ``extra_aggs``."""
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("most_recent_order"),
        F.count("order_id").alias("number_of_orders"),
        *extra_aggs,
    )


def amount_columns(methods: Sequence[str]) -> list[str]:
    """Return the amount column names: one per payment method, followed by the total."""
    return [*(f"{method}_amount" for method in methods), "amount"]


def split_amount_by_method(payments: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Pivot each amount into its method's column, with 0 in the others. Unlisted methods count only toward the total."""
    method_amounts = [
        F.when(F.col("payment_method") == method, F.col("amount")).otherwise(0)
        for method in methods
    ]
    return payments.select("order_id", *method_amounts, "amount").toDF(
        "order_id", *amount_columns(methods)
    )


def sum_per_order(amounts: DataFrame) -> DataFrame:
    """Group by ``order_id`` and sum all remaining columns."""
    sum_exprs = (
        F.sum(name).cast(MONEY_TYPE).alias(name)
        for name in amounts.columns
        if name != "order_id"
    )
    return amounts.groupBy("order_id").agg(*sum_exprs)


def order_amounts(payments: DataFrame, methods: Sequence[str] = ()) -> DataFrame:
    """Compute the amount paid per order, for each of ``methods`` and in total."""
    return sum_per_order(split_amount_by_method(payments, methods))


def orders_mart(
    orders: DataFrame, payments: DataFrame, methods: Sequence[str] = PAYMENT_METHODS
) -> DataFrame:
    """Left join orders to their payment amounts, which are all null for orders without payments."""
    return lookup_join(orders, order_amounts(payments, methods), ["order_id"])


def customers_mart(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Left join customers to their order history and lifetime value, which are all null for customers without orders."""
    return customers_from_orders_mart(customers, orders_mart(orders, payments, ()))


def customers_from_orders_mart(
    customers: DataFrame, paid_orders: DataFrame
) -> DataFrame:
    """Build the customers mart with a single aggregation over orders that already have an ``amount`` column."""
    lifetime_value = F.sum("amount").cast(MONEY_TYPE).alias("customer_lifetime_value")
    return lookup_join(
        customers,
        aggregate_customer_orders(paid_orders, lifetime_value),
        ["customer_id"],
    )


def aggregate_customer_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute ``total_amount`` per customer. Payments with no matching order are grouped under a null ``customer_id``."""
    order_totals = order_amounts(payments)
    matched_df = lookup_join(
        orders.select("order_id", "customer_id"), order_totals, ["order_id"], "inner"
    )
    unmatched_df = order_totals.join(
        orders.select("order_id").distinct(), "order_id", "left_anti"
    )
    return (
        matched_df.unionByName(unmatched_df, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(F.sum("amount").cast(MONEY_TYPE).alias("total_amount"))
    )


def reconcile_payments(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Group payments by how often the customers mart counts them, with ``paid`` and ``in_mart`` totals.

    Duplicate join keys are pre-aggregated to counts to avoid join fan-out.
    """
    customer_counts = customers.groupBy("customer_id").count()
    match_counts = (
        lookup_join(
            orders.select("order_id", "customer_id"), customer_counts, ["customer_id"]
        )
        .groupBy("order_id")
        .agg(total("count").alias("times"))
    )
    order_totals = payments.groupBy("order_id").agg(
        F.count("*").alias("payments"), total("amount").cast(MONEY_TYPE).alias("paid")
    )
    match_count = F.col("times")
    category = (
        F.when(match_count.isNull(), "no_order")
        .when(match_count == 0, "no_customer")
        .when(match_count == 1, "counted_once")
        .otherwise("counted_repeatedly")
    )
    return (
        order_totals.join(match_counts, "order_id", "left")
        .groupBy(category.alias("bucket"))
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("paid").cast(MONEY_TYPE).alias("paid"),
            total(match_count * F.col("paid")).cast(MONEY_TYPE).alias("in_mart"),
        )
    )


def _key_tests(column: str) -> list:
    return [Unique(column), NotNull(column)]


_STATUS_TEST = AcceptedValues("status", ORDER_STATUSES)
_METHOD_TEST = AcceptedValues("payment_method", PAYMENT_METHODS)

STG_CUSTOMERS = Model(
    "stg_customers",
    staged_customers,
    ["raw_customers"],
    VIEW,
    _key_tests("customer_id"),
)
STG_ORDERS = Model(
    "stg_orders",
    staged_orders,
    ["raw_orders"],
    VIEW,
    [*_key_tests("order_id"), _STATUS_TEST],
)
STG_PAYMENTS = Model(
    "stg_payments",
    staged_payments,
    ["raw_payments"],
    VIEW,
    [*_key_tests("payment_id"), _METHOD_TEST],
)
STAGING = (STG_CUSTOMERS, STG_ORDERS, STG_PAYMENTS)
CUSTOMERS = Model(
    "customers",
    customers_mart,
    [model.name for model in STAGING],
    TABLE,
    _key_tests("customer_id"),
)


def make_orders_model(methods: Sequence[str] = PAYMENT_METHODS) -> Model:
    """Create the orders mart model for the given payment methods, with the tests that depend on no other mart."""
    not_null_tests = [
        NotNull(name) for name in ("customer_id", *amount_columns(methods))
    ]
    inputs = [STG_ORDERS.name, STG_PAYMENTS.name]
    tests = [*_key_tests("order_id"), _STATUS_TEST, *not_null_tests]
    return Model("orders", partial(orders_mart, methods=methods), inputs, TABLE, tests)


def get_model_layers(
    methods: Sequence[str] = PAYMENT_METHODS,
) -> tuple[Sequence[Model], ...]:
    """Return the staging and mart layers in build order, with all their tests.

    The customers mart reads the materialized orders mart, so payments are aggregated and joined to orders only once.
    """
    orders = make_orders_model(methods)
    customers = replace(
        CUSTOMERS,
        select=customers_from_orders_mart,
        inputs=[STG_CUSTOMERS.name, orders.name],
    )
    customer_fk_test = Relationship("customer_id", CUSTOMERS.name, "customer_id")
    return STAGING, (
        replace(orders, tests=[*orders.tests, customer_fk_test]),
        customers,
    )


def filter_valid_sources(
    sources: Mapping[str, DataFrame], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Return the raw tables without the rows that would fail a staging test.

    Each table is written once, to ``screened/<table>.parquet`` in the warehouse. Invalid rows are quarantined in the
    ``set_aside=yes`` partition, along with the tests they failed.
    """
    value_tests = {"raw_orders": [_STATUS_TEST], "raw_payments": [_METHOD_TEST]}

    def validate_source(name: str) -> DataFrame:
        flagged_df = with_failed_tests(
            sources[name], [*_key_tests("id"), *value_tests.get(name, [])]
        )
        flagged_df = flagged_df.withColumn(
            "set_aside", F.expr("IF(size(failed_tests) > 0, 'yes', 'no')")
        )
        stored_df = write_table(
            flagged_df, f"{warehouse.folder}/screened", name, partition_by="set_aside"
        )
        return stored_df.where("set_aside = 'no'").drop("set_aside", "failed_tests")

    return dict(
        zip(
            sources,
            run_concurrently(warehouse.spark, validate_source, sources),
            strict=True,
        )
    )
