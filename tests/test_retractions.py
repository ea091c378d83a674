"""Tests for retract streams built from CDC events and the per-batch cost of incremental aggregates over them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from millrace.sources.batches import list_committed_batch_paths
from millrace.sources.storage import table_path
from millrace.sources.tables import PAYMENT_CHANGES, USER_CHANGES
from millrace.streaming import changes
from millrace.streaming.live_table import LiveTable
from millrace.streaming.retractions import to_retract_stream
from millrace.streaming.runner import await_all, stream_table
from tests.support import (
    assert_same_rows,
    change,
    payment,
    rows_moved,
    collect_rows,
    user,
)


def live_payments(records):
    latest_by_id = {}
    for *_, envelope in sorted(
        records, key=lambda record: (record[4]["source"]["lsn"], record[1], record[0])
    ):
        latest_by_id[(envelope["after"] or envelope["before"])["id"]] = envelope[
            "after"
        ]
    return {tuple(row.values()) for row in latest_by_id.values() if row}


def random_records(count):
    rng = random.Random(7)
    for offset in range(count):
        row = payment(
            f"p{rng.randrange(40)}",
            rng.choice(["ann", "bob", None]),
            rng.choice([1, 2**31 - 1, None]),
        )
        yield offset, rng.randrange(3), *change(
            rng.randrange(30), rng.choice("cuudr"), row
        )[2:]


@pytest.mark.parametrize(
    "clock", [(1, 2, 3, 4), (4, 2, 3, 1)], ids=["steady", "set back"]
)
def test_each_batch_emits_delta_between_snapshots(
    spark, deliver, source, target, monkeypatch, clock
):
    records, seen = list(random_records(180)), []
    batches = [records[:60], records[40:120], records[120:], records[::2]]
    for second, batch in zip(clock, batches, strict=True):
        monkeypatch.setattr(
            F,
            "current_timestamp",
            lambda second=second: F.timestamp_seconds(F.lit(second)),
        )
        deliver(PAYMENT_CHANGES, *batch)
        retract_stream = to_retract_stream(
            stream_table(spark, source, PAYMENT_CHANGES), ["user_id", "amount"]
        )
        LiveTable.appending(
            retract_stream.select("sign", "id", "row.*"), target
        ).catch_up()
        previous, current = live_payments(seen), live_payments(seen := seen + batch)
        expected = [(-1, *row) for row in previous - current] + [
            (1, *row) for row in current - previous
        ]
        assert_same_rows(
            spark.read.parquet(
                max(list_committed_batch_paths(spark, target))
            ).collect(),
            expected,
        )
    assert not expected


def test_batch_of_random_ids_updates_only_affected_state_rows(
    spark, frame, deliver, source, target
):
    def deliver_payments(offsets_expr, lsn, user_id):
        template_df = frame(
            [change(lsn, "u", payment("", user_id, 2))], PAYMENT_CHANGES.schema
        )
        changes_df = template_df.withColumn(
            "record_offset", F.explode(F.expr(offsets_expr))
        )
        value = F.col("record_value").withField(
            "after.id", F.md5(F.col("record_offset").cast("string"))
        )
        changes_df.withColumn("record_value", value).write.parquet(
            table_path(source, PAYMENT_CHANGES.name), "append"
        )

    def build_totals():
        change_streams = (
            stream_table(spark, source, table)
            for table in (USER_CHANGES, PAYMENT_CHANGES)
        )
        return changes.user_totals(*change_streams, target)

    deliver(
        USER_CHANGES,
        change(1, "c", user("ann", "Ann")),
        change(2, "c", user("bob", "Bob")),
    )
    deliver_payments("sequence(1L, 100000L)", 3, "ann")
    build_totals().catch_up()
    deliver_payments("sequence(1L, 100000L, 50L)", 4, "bob")
    batch_progress = []
    with rows_moved(spark) as io_metrics:
        await_all(build_totals().start(), on_batch=batch_progress.append)
    (state,) = batch_progress[-1].stateOperators
    assert (state.numRowsUpdated, state.numRowsTotal) == (2000, 100_000)
    assert io_metrics["read"] <= 2000 and io_metrics["written"] == 2
    assert collect_rows(build_totals().read()) == [
        ("ann", "Ann", 98_000, 196_000),
        ("bob", "Bob", 2000, 4000),
    ]
