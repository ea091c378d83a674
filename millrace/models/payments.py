"""Payment models and reports built on the landed user and payment change logs.

Both models rank and join *change records*, so each update or replay counts as a separate row.
``get_latest_live_payments`` is the equivalent query over the current table state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.models.build import Model
from millrace.operators.changelog import (
    CREATE,
    RECORD_ORDER,
    SNAPSHOT,
    deduplicate_changes,
    is_delete,
    last_changes,
    get_current_rows,
    get_latest_records,
    extract_row_changes,
)
from millrace.operators.joins import as_of_join, lookup_join
from millrace.operators.ranking import top_n_per_group
from millrace.quality.data_tests import NotEmpty, NotNull
from millrace.sources.catalog import EXTERNAL

MAX_PAYMENTS_PER_USER = 3
PAYER_ID_COLUMN = "record_value.after.user_id"
AMOUNT_COLUMN = "record_value.after.amount"


def latest_payments(
    payment_log: DataFrame, count: int = MAX_PAYMENTS_PER_USER
) -> DataFrame:
    """Return each user's latest payment records with all columns plus ``rn``. Deletes are grouped under a null user id."""
    return get_latest_records(payment_log, PAYER_ID_COLUMN, count)


def user_payments(user_log: DataFrame, latest: DataFrame) -> DataFrame:
    """Join each user record to that user's latest payments, returning ``name`` and ``amount``."""
    return lookup_join(
        _select_user_names(user_log),
        latest.select(PAYER_ID_COLUMN, AMOUNT_COLUMN),
        ["user_id"],
        "inner",
    ).drop("user_id")


LATEST_PAYMENTS = Model(
    "latest_payments_per_user",
    latest_payments,
    ["payment_log"],
    EXTERNAL,
    [NotNull(PAYER_ID_COLUMN), NotNull(AMOUNT_COLUMN), NotEmpty()],
)
USER_PAYMENTS = Model(
    "user_latest_payments",
    user_payments,
    ["user_log", LATEST_PAYMENTS.name],
    EXTERNAL,
    [NotNull("name"), NotNull("amount"), NotEmpty()],
)
LAYERS = ([LATEST_PAYMENTS], [USER_PAYMENTS])


def get_customer_names(user_log: DataFrame, payment_log: DataFrame) -> DataFrame:
    """Return the distinct names in ``user_payments``. Any user with a payment appears there, so no ranking is needed."""
    payer_ids = payment_log.select(PAYER_ID_COLUMN).distinct()
    paying_users = lookup_join(
        _select_user_names(user_log), payer_ids, ["user_id"], "left_semi"
    )
    return paying_users.select(F.col("name").alias("customer_name")).distinct()


def compute_customer_totals(user_payments_df: DataFrame) -> DataFrame:
    """Build the customer report: payment count and total amount per name in ``user_payments``."""
    return user_payments_df.groupBy(F.col("name").alias("customer_name")).agg(
        F.count("*").alias("payments"), F.sum("amount").alias("total_amount")
    )


def count_pairs_by_day(user_log: DataFrame, latest: DataFrame) -> DataFrame:
    """Count the ``pairs`` in ``user_payments`` by the ``day`` of each side, without computing the full join."""
    user_counts = user_log.groupBy(
        F.col("record_value.after.id").alias("user_id"), F.col("day").alias("user_day")
    ).count()
    joined_df = user_counts.join(
        latest.selectExpr(PAYER_ID_COLUMN, "day AS payment_day"), "user_id"
    )
    return joined_df.groupBy("user_day", "payment_day").agg(
        F.sum("count").alias("pairs")
    )


def select_payment_records(payment_log: DataFrame) -> DataFrame:
    """Select ``user_id``, ``payment_id``, ``amount`` and the record ordering columns from the log."""
    return payment_log.selectExpr(
        PAYER_ID_COLUMN,
        "record_value.after.id AS payment_id",
        AMOUNT_COLUMN,
        *RECORD_ORDER,
    )


def build_amount_series(
    payment_log: DataFrame, count: int = MAX_PAYMENTS_PER_USER
) -> DataFrame:
    """Build the payment bar chart data: the amounts of the latest payments, with one series per user."""
    latest = get_latest_records(select_payment_records(payment_log), "user_id", count)
    return latest.groupBy("user_id", "payment_id").agg(F.sum("amount").alias("amount"))


def get_latest_live_payments(
    user_log: DataFrame, payment_log: DataFrame, count: int = MAX_PAYMENTS_PER_USER
) -> DataFrame:
    """Return each user's most recently changed payments, excluding deleted users and deleted payments."""
    payments = get_current_rows(extract_row_changes(payment_log)).withColumnRenamed(
        "id", "payment_id"
    )
    latest = top_n_per_group(
        payments, ["user_id"], [F.desc("last_lsn"), F.asc("payment_id")], count
    )
    users = (
        last_changes(extract_row_changes(user_log))
        .where(~is_delete())
        .selectExpr("id AS user_id", "after.name")
    )
    return users.join(latest, "user_id").select(
        "user_id", "name", "rn", "payment_id", "amount"
    )


def join_payer_as_of(user_log: DataFrame, payment_log: DataFrame) -> DataFrame:
    """Join each created payment to its user's name and email as of the payment's log sequence number (LSN)."""
    user_changes = extract_row_changes(user_log)
    payment_changes = extract_row_changes(payment_log)
    payments = (
        deduplicate_changes(payment_changes)
        .where(F.col("op").isin(CREATE, SNAPSHOT))
        .selectExpr("id AS payment_id", "lsn", "after.user_id", "after.amount")
    )
    users = deduplicate_changes(user_changes).select(
        F.col("id").alias("user_id"),
        "lsn",
        F.col("lsn").alias("user_lsn"),
        *(
            F.when(~is_delete(), F.col(f"after.{name}")).alias(name)
            for name in ("name", "email")
        ),
    )
    keys_with_duplicates = payment_changes.select("after.user_id", "lsn", "id").union(
        user_changes.select("id", "lsn", "id")
    )
    return as_of_join(payments, users, ["user_id"], "lsn", like=keys_with_duplicates)


def summarize_orphan_payments(user_log: DataFrame, payment_log: DataFrame) -> DataFrame:
    """Count and sum the current payments that reference each ``deleted`` or ``unknown`` user."""
    totals = (
        get_current_rows(extract_row_changes(payment_log))
        .where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("total_amount"))
    )
    users = last_changes(extract_row_changes(user_log)).selectExpr(
        "id AS user_id", "op"
    )
    reason = F.when(F.isnull("op"), "unknown").when(is_delete(), "deleted")
    return (
        totals.join(users, "user_id", "left")
        .select("user_id", reason.alias("reason"), "payments", "total_amount")
        .where("reason IS NOT NULL")
    )


def _select_user_names(user_log: DataFrame) -> DataFrame:
    return user_log.selectExpr(
        "record_value.after.id AS user_id", "record_value.after.name"
    )
