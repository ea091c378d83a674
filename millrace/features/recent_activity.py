"""Rolling-window user activity features for each payment, updated incrementally from a payment stream."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.times import HOUR_MS
from millrace.operators.frames import union_by_name, union_with_label
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import newest_per_group, top_n_per_group
from millrace.operators.sequences import SlicedWindow, forward_fill, running_sum
from millrace.session import run_concurrently
from millrace.sources.merge_table import MergeTable
from millrace.sources.storage import scratch

PAYMENT_SCHEMA = "payment_id string, user_id string, amount int, paid_ms bigint"
_DELIVERY_ORDER = ("paid_ms", "record_partition", "record_offset")


def with_recent_activity(
    payments: DataFrame, short_hours: int, long_hours: int
) -> DataFrame:
    """Add the user's prior payment counts in both windows, total spend in the long window, and ``gap_ms`` since
    the previous payment. Payments with the same timestamp are excluded from each other's features.

    Each payment is added to running sums just after its timestamp and subtracted just after each window ends. The
    cost is linear in a user's payment count, and high-volume users are split across tasks to handle skew.
    """
    events_expr = f"""stack(4,
        paid_ms, false, 0, 0, NULL,
        paid_ms, true, 1, 1, paid_ms,
        paid_ms + {short_hours * HOUR_MS}L, true, -1, 0, NULL,
        paid_ms + {long_hours * HOUR_MS}L, true, 0, -1, NULL
    ) AS (at, is_change, short_step, long_step, entered)"""
    events = payments.selectExpr("user_id", "payment_id", "amount", events_expr)
    running_totals = SlicedWindow(
        events, ["user_id"], ["at", "is_change", "payment_id"]
    ).annotate(
        events,
        short_count=running_sum("short_step"),
        long_count=running_sum("long_step"),
        spent=running_sum(F.expr("long_step * bigint(amount)")),
        previous=forward_fill("entered"),
    )
    feature_exprs = "short_count", "long_count", "spent", "at - previous"
    features = running_totals.where("NOT is_change").selectExpr(
        "payment_id", "user_id", "amount", "at", *feature_exprs
    )
    return features.toDF(
        *StructType.fromDDL(PAYMENT_SCHEMA).names,
        *feature_names(short_hours, long_hours),
    )


def feature_names(short_hours: int, long_hours: int) -> list[str]:
    """Return the names of the columns added by ``with_recent_activity``."""
    return [
        f"payments_{short_hours}h",
        f"payments_{long_hours}h",
        f"spent_{long_hours}h",
        "gap_ms",
    ]


class RecentActivity:
    """Maintains per-payment features in ``folder``, deduplicating each payment to its earliest delivery.

    A batch rewrites rows only for the affected users, starting at each user's earliest changed timestamp, and looks
    back only one long window. The feature table is laid out by time to support this. The only older value needed is
    the previous payment time, which comes from a stored row's ``gap_ms`` or from a separate table of each user's
    latest payment time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, short_hours: int, long_hours: int
    ) -> None:
        if not 0 < short_hours < long_hours:
            raise ValueError("the short window must be shorter than the long one")
        self._spark = spark
        self._windows = (short_hours, long_hours)
        delivery_schema = StructType.fromDDL(
            f"{PAYMENT_SCHEMA}, record_partition int, record_offset bigint"
        )
        feature_ddl = ", ".join(
            f"{name} bigint" for name in feature_names(*self._windows)
        )
        feature_schema = StructType.fromDDL(
            f"{PAYMENT_SCHEMA}, {feature_ddl}, removed boolean, updated_in bigint"
        )
        latest_schema = StructType.fromDDL(
            "user_id string, paid_ms bigint, updated_in bigint"
        )
        make_table = partial(MergeTable, spark, expire=True)
        self._deliveries = make_table(
            f"{folder}/deliveries",
            delivery_schema,
            _get_earliest_deliveries,
            key="payment_id",
        )
        self._features = make_table(
            f"{folder}/features", feature_schema, _newest, key="paid_ms"
        )
        self._latest = make_table(
            f"{folder}/latest",
            latest_schema,
            partial(_newest, keys=["user_id"]),
            key="user_id",
        )

    def apply(self, deliveries: DataFrame, batch_id: int) -> None:
        """Upsert payments, which must include their partition and offset. Retrying a batch is idempotent."""
        batch_id_col = F.lit(batch_id).cast("bigint")
        lookback_ms = self._windows[1] * HOUR_MS
        with scratch(self._spark) as materialize:
            incoming = materialize(_get_earliest_deliveries(deliveries))
            changes = materialize(
                _get_changed_payments(
                    self._deliveries.lookup(incoming.select("payment_id"), batch_id),
                    incoming,
                )
            )
            affected_users = changes.groupBy("user_id").agg(
                F.min("paid_ms").alias("since")
            )
            in_lookback = F.col("paid_ms") >= F.col("since") - lookback_ms
            if (min_paid_ms := changes.agg(F.min("paid_ms")).first()[0]) is not None:
                existing = self._features.lookup(
                    changes.select("user_id"),
                    batch_id,
                    f"paid_ms >= {min_paid_ms - lookback_ms}",
                )
                recent = materialize(
                    lookup_join(
                        existing.where("NOT removed"), affected_users, ["user_id"]
                    ).where(in_lookback)
                )
                latest = self._latest.lookup(changes.select("user_id"), batch_id).join(
                    affected_users, "user_id"
                )
                payment_times = union_by_name(
                    [
                        latest,
                        recent.selectExpr(
                            "user_id", "since", "paid_ms - gap_ms AS paid_ms"
                        ),
                    ]
                )
                active = _newest(
                    union_by_name(
                        [recent, changes.withColumn("updated_in", batch_id_col)]
                    )
                ).where("NOT removed")
                prior_times = (
                    payment_times.where(~in_lookback)
                    .select("user_id", "paid_ms")
                    .distinct()
                )
                feature_input = materialize(
                    union_by_name([active.select(*incoming.columns[:4]), prior_times])
                )
                recomputed = lookup_join(
                    materialize(with_recent_activity(feature_input, *self._windows)),
                    affected_users,
                    ["user_id"],
                )
                upserts = (
                    recomputed.where("paid_ms >= since")
                    .drop("since")
                    .withColumn("removed", F.lit(False))
                )
                last_paid = (
                    union_by_name([feature_input, affected_users])
                    .groupBy("user_id")
                    .agg(F.max("paid_ms").alias("paid_ms"))
                )

                def merge(table: MergeTable, rows: DataFrame) -> None:
                    table.merge(
                        rows.withColumn("updated_in", batch_id_col),
                        batch_id,
                        combined=True,
                    )

                updates = [
                    (
                        self._features,
                        union_by_name([upserts, changes.where("removed")]),
                    ),
                    (self._latest, last_paid),
                ]
                run_concurrently(self._spark, lambda update: merge(*update), updates)
            self._deliveries.merge(incoming, batch_id, combined=True)

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been fully merged."""
        return self._deliveries.has(batch_id)

    def read(self) -> DataFrame:
        """Return the current features, one row per payment."""
        return self._features.read().where("NOT removed").drop("removed", "updated_in")


def _get_earliest_deliveries(deliveries: DataFrame) -> DataFrame:
    return top_n_per_group(
        deliveries, ["payment_id"], list(map(F.asc, _DELIVERY_ORDER)), 1
    ).drop("rn")


def _newest(
    rows: DataFrame, keys: Sequence[str] = ("user_id", "payment_id", "paid_ms")
) -> DataFrame:
    return newest_per_group(rows, keys, ["updated_in"])


def _get_changed_payments(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return payments with a new earliest delivery, plus a tombstone for the old row if the user or time changed."""
    state = F.struct(*_DELIVERY_ORDER, "user_id", "amount")
    return (
        union_with_label({"stored": existing, "arrived": incoming}, "origin")
        .groupBy("payment_id")
        .agg(
            F.min(F.when(F.col("origin") == "stored", state)).alias("was"),
            F.min(state).alias("now"),
        )
        .where("NOT was <=> now")
        .selectExpr(
            "payment_id",
            """stack(2, now.user_id, now.amount, now.paid_ms, false,
                     IF(was.user_id = now.user_id AND was.paid_ms = now.paid_ms, NULL, was.user_id),
                     was.amount, was.paid_ms, true)
               AS (user_id, amount, paid_ms, removed)""",
        )
        .where("user_id IS NOT NULL")
    )
