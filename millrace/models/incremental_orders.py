"""Update the orders mart incrementally from new orders and payments, without a full rebuild."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.models import commerce
from millrace.operators.frames import union_by_name
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import newest_per_group
from millrace.sources.merge_table import MergeTable
from millrace.sources.storage import scratch

_ORDER_SCHEMA = "order_id bigint, customer_id bigint, order_date date, status string"
# Order ids may be duplicated or null, so use a surrogate key: the increment that inserted the row and its id within it.
_ROW_KEY = ["arrived_in", "arrival_no"]


class IncrementalOrdersMart:
    """An orders mart stored in ``folder``, alongside a table of payment totals per order id.

    The totals include payments whose order has not arrived yet. Each increment writes only new orders and orders
    with new payments, and reads only the files whose order id range it overlaps.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        methods: Sequence[str] = commerce.PAYMENT_METHODS,
    ) -> None:
        self._methods = methods
        self._amounts = commerce.amount_columns(methods)
        amount_fields = ", ".join(
            f"{name} {commerce.MONEY_TYPE}" for name in self._amounts
        )
        amounts_schema = StructType.fromDDL(f"order_id bigint, {amount_fields}")
        mart_schema = StructType.fromDDL(
            f"{_ORDER_SCHEMA}, {amount_fields}, arrived_in bigint, arrival_no bigint, updated_in bigint"
        )
        keep_latest = partial(newest_per_group, keys=_ROW_KEY, order=["updated_in"])
        make_table = partial(MergeTable, spark, key="order_id", expire=True)
        self._paid = make_table(
            f"{folder}/order_amounts", amounts_schema, commerce.sum_per_order
        )
        self._mart = make_table(f"{folder}/orders", mart_schema, keep_latest)

    def apply(
        self, raw_orders: DataFrame, raw_payments: DataFrame, increment: int
    ) -> None:
        """Merge an increment. Increment ids must increase; retries are idempotent and only finish interrupted work."""
        if self.has(increment):
            return
        increment_col = F.lit(increment).cast("bigint")
        payments = commerce.staged_payments(raw_payments).where("order_id IS NOT NULL")
        with scratch(raw_orders.sparkSession) as materialize:
            # A lookup scans its keys more than once, so materialize them to avoid rereading the increment's source.
            new_amounts = materialize(
                commerce.sum_per_order(
                    commerce.split_amount_by_method(payments, self._methods)
                )
            )
            self._paid.merge(new_amounts, increment, combined=True)

            orders_to_update = _filter_by_order_ids(
                self._mart, new_amounts, before=increment
            ).drop(*self._amounts)
            keyed_df = union_by_name(
                [commerce.staged_orders(raw_orders), orders_to_update]
            ).withColumns(
                {
                    "arrived_in": F.coalesce("arrived_in", increment_col),
                    "arrival_no": F.coalesce(
                        "arrival_no", F.monotonically_increasing_id()
                    ),
                    "updated_in": increment_col,
                }
            )
            # Write rows in the same stage that generates their ids, so a task retry cannot produce duplicate ids.
            upserts = materialize(keyed_df)
            amounts = _filter_by_order_ids(self._paid, upserts, before=increment + 1)
            self._mart.merge(
                lookup_join(upserts, amounts, ["order_id"]), increment, combined=True
            )

    def has(self, increment: int) -> bool:
        """Return whether the increment has been fully merged."""
        return self._mart.has(increment)

    def read(self) -> DataFrame:
        """Read the mart as of the last fully merged increment."""
        return self._mart.read(revising="updated_in > arrived_in").drop(
            *_ROW_KEY, "updated_in"
        )


def _filter_by_order_ids(table: MergeTable, df: DataFrame, before: int) -> DataFrame:
    """Look up the rows of ``table`` for the order ids in ``df``, pruning the scan to their min/max range."""
    order_ids = df.select("order_id")
    min_id, max_id = order_ids.agg(F.min("order_id"), F.max("order_id")).first()
    return table.lookup(
        order_ids,
        before,
        "false" if min_id is None else f"order_id BETWEEN {min_id} AND {max_id}",
    )
