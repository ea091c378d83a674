"""The orders mart, updated incrementally from the order and payment streams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.models.incremental_orders import IncrementalOrdersMart
from millrace.operators.frames import union_with_label
from millrace.streaming.live_table import LiveTable


def orders_mart(
    raw_orders: DataFrame, raw_payments: DataFrame, folder: str
) -> LiveTable:
    """Apply each micro-batch of orders and payments to the mart as a single incremental update."""
    mart = IncrementalOrdersMart(raw_orders.sparkSession, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        mart.apply(
            batch.where("kind = 'order'"), batch.where("kind = 'payment'"), batch_id
        )

    events = union_with_label({"order": raw_orders, "payment": raw_payments}, "kind")
    return LiveTable(events, folder, process_batch, mart.has, mart.read)
