"""Tables maintained incrementally from CDC streams, with support for out-of-order records.

No watermarks are used, so records that arrive days late are still applied.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.measures import total
from millrace.models.payments import MAX_PAYMENTS_PER_USER, select_payment_records
from millrace.operators.changelog import (
    CHANGE_ORDER,
    image_field,
    is_delete,
    last_changes,
    get_latest_records,
    extract_row_changes,
)
from millrace.operators.frames import union_by_name
from millrace.streaming.live_table import LiveTable, deduplicate_stream
from millrace.streaming.retractions import to_retract_stream


def build_mirror_table(
    change_log: DataFrame, folder: str, key: str = "id"
) -> LiveTable:
    """Build a replica of the source table. Deletes are kept as tombstones so that late changes cannot restore a row."""
    changes = extract_row_changes(change_log, key).select(
        "id", *CHANGE_ORDER, "op", "after"
    )

    def build_view(state_df: DataFrame) -> DataFrame:
        return state_df.where(~is_delete()).selectExpr("after.*", "lsn AS last_lsn")

    return LiveTable.merging(changes, folder, last_changes, build_view, key="id")


def first_deliveries(
    change_log: DataFrame, folder: str, field_aliases: Mapping[str, str]
) -> LiveTable:
    """Build a table of deduplicated changes with ``lsn``, ``op`` and the row fields renamed by ``field_aliases``."""
    row_columns = [
        image_field(field).alias(name) for field, name in field_aliases.items()
    ]
    changes = change_log.select(
        "record_value.source.lsn", "record_value.op", *row_columns
    ).where("lsn IS NOT NULL")
    return LiveTable.appending(deduplicate_stream(changes), folder)


def latest_payments(
    payment_log: DataFrame, folder: str, limit: int = MAX_PAYMENTS_PER_USER
) -> LiveTable:
    """Build a table of each user's latest ``limit`` payment records.

    Older records can never re-enter the top-n, so they are not stored.
    """
    records = select_payment_records(payment_log).where("user_id IS NOT NULL")

    def keep_latest(rows: DataFrame) -> DataFrame:
        return get_latest_records(rows.distinct(), "user_id", limit).drop("rn")

    def build_view(state_df: DataFrame) -> DataFrame:
        ranked_df = get_latest_records(state_df, "user_id", limit)
        return ranked_df.select(
            "user_id", "rn", "payment_id", "amount", "record_timestamp"
        )

    return LiveTable.merging(records, folder, keep_latest, build_view, key="user_id")


def user_totals(user_log: DataFrame, payment_log: DataFrame, folder: str) -> LiveTable:
    """Build a table of each user's name, payment count and total amount, excluding deleted users and payments.

    Both logs feed one query, so there is a single writer. An updated payment is retracted from its previous user's
    total and added with its new values, so a batch never recomputes a total or reads unchanged payments.
    """
    users = extract_row_changes(user_log).select(
        F.col("id").alias("user_id"),
        F.struct(*CHANGE_ORDER, "op", "after.name").alias("user"),
    )
    payment_deltas = to_retract_stream(payment_log, ["user_id", "amount"]).selectExpr(
        "row.user_id", "sign AS payments", "sign * row.amount AS total_amount"
    )

    def build_view(state_df: DataFrame) -> DataFrame:
        return state_df.where(~is_delete("user.op")).select(
            "user_id", "user.name", "payments", "total_amount"
        )

    return LiveTable.merging(
        union_by_name([users, payment_deltas]),
        folder,
        _aggregate_user_totals,
        build_view,
        key="user_id",
    )


def _aggregate_user_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(
        F.max("user").alias("user"),
        total("payments").alias("payments"),
        total("total_amount").alias("total_amount"),
    )
