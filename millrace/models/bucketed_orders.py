"""Build the orders mart from co-bucketed staging tables to avoid a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.models.commerce import (
    MONEY_TYPE,
    PAYMENT_METHODS,
    order_amounts,
    orders_mart,
)
from millrace.operators.frames import union_by_name
from millrace.operators.joins import filter_by_keys
from millrace.operators.skew import find_hot_groups
from millrace.sources.catalog import TABLE, BucketSpec, Warehouse

ORDERS = "orders_by_id"
PAYMENTS = "payments_by_order"


@dataclass(frozen=True)
class BucketedOrders:
    """Orders and payments tables, each bucketed by order id into ``buckets`` buckets and overwritten independently.

    A single task reads each bucket, so skewed keys must be avoided. Payments are therefore pre-aggregated, and order
    rows with a hot key, such as null, are salted across all buckets and joined separately.
    """

    warehouse: Warehouse
    buckets: int

    def store_orders(self, orders: DataFrame) -> None:
        """Overwrite the orders table with the given staged orders."""
        hot_groups = find_hot_groups(orders, ["order_id"])
        flagged_df = orders.withColumn("is_hot", F.lit(False))
        if hot_groups:
            flagged_df = hot_groups.mark(orders).select(
                *orders.columns, F.isnotnull("_hot").alias("is_hot")
            )
        salted_key = F.xxhash64(*orders.columns, F.spark_partition_id())
        keyed_df = flagged_df.withColumn(
            "filed_under",
            F.when(F.col("is_hot"), salted_key).otherwise(F.col("order_id")),
        )
        self.warehouse.store(
            keyed_df, ORDERS, TABLE, BucketSpec("filed_under", self.buckets)
        )

    def store_payments(self, payments: DataFrame) -> None:
        """Overwrite the payments table with the given staged payments, summed by order and payment method."""
        totals = payments.groupBy("order_id", "payment_method").agg(
            F.sum("amount").cast(MONEY_TYPE).alias("amount")
        )
        self.warehouse.store(
            totals.where("order_id IS NOT NULL"),
            PAYMENTS,
            TABLE,
            BucketSpec("order_id", self.buckets),
        )

    def mart(self, methods: Sequence[str] = PAYMENT_METHODS) -> DataFrame:
        """Build the orders mart for the given payment methods. Only rows with hot keys, if any, are shuffled."""
        orders, payments = (
            self.warehouse.read(name, TABLE) for name in (ORDERS, PAYMENTS)
        )
        amounts = order_amounts(payments, methods).withColumnRenamed(
            "order_id", "filed_under"
        )
        joined_dfs = [
            orders.where("NOT is_hot").join(
                amounts.hint("merge"), "filed_under", "left"
            )
        ]
        if not (hot_orders := orders.where("is_hot")).isEmpty():
            joined_dfs.append(
                orders_mart(
                    hot_orders,
                    filter_by_keys(payments, hot_orders.select("order_id").distinct()),
                    methods,
                )
            )
        return union_by_name(joined_dfs).drop("filed_under", "is_hot")
