"""Feature views with one row per entity and active day, valid from the end of that day.

Undated events sort last, in a row with a null ``valid_from``. They are included in serving but excluded from training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.features.store import VALID_FROM
from millrace.functions.measures import total
from millrace.functions.times import epoch_ms_to_date
from millrace.operators.changelog import (
    CREATE,
    SNAPSHOT,
    deduplicate_changes,
    extract_row_changes,
)

# Order status does not record when a return happened, so this feature would leak future returns into training.
SERVING_ONLY_FEATURES = ("returned_orders",)


def customer_features(orders_mart: DataFrame) -> DataFrame:
    """Compute each customer's cumulative order count, returned order count and spend."""
    return _compute_running_totals(
        orders_mart.withColumnRenamed("order_date", "day"),
        "customer_id",
        orders=F.count("*"),
        returned_orders=F.count_if(F.col("status") == "returned"),
        spent=total("amount"),
    )


def payer_features(payment_log: DataFrame) -> DataFrame:
    """Compute each user's cumulative payment count and amount, ignoring later updates and deletes."""
    inserts = deduplicate_changes(extract_row_changes(payment_log)).where(
        F.col("op").isin(CREATE, SNAPSHOT)
    )
    payments = inserts.select(
        "after.user_id",
        "after.amount",
        epoch_ms_to_date(F.col("changed_ms")).alias("day"),
    )
    return _compute_running_totals(
        payments, "user_id", payments=F.count("*"), paid=total("amount")
    )


def _compute_running_totals(
    events: DataFrame, entity_key: str, **daily_aggs: Column
) -> DataFrame:
    """Compute running totals of daily aggregates. Pre-aggregating to one row per entity and day limits window skew."""
    grouped = events.dropna(subset=[entity_key]).groupBy(entity_key, "day")
    window = (
        Window.partitionBy(entity_key)
        .orderBy(F.asc_nulls_last("day"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return grouped.agg(
        *(agg_expr.alias(name) for name, agg_expr in daily_aggs.items())
    ).select(
        entity_key,
        F.date_add("day", 1).cast("timestamp_ntz").alias(VALID_FROM),
        *(F.sum(name).over(window).alias(name) for name in daily_aggs),
    )
