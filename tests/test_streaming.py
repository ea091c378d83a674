"""Tests for streaming queries that are stopped and restarted with new input."""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from millrace.plans import features, log_audits, streams
from millrace.sources.batches import CommitStore, publish
from millrace.sources.tables import (
    GROUND_TRUTH,
    PAYMENT_CHANGES,
    PAYMENT_ROW,
    PAYMENT_TOPIC,
    PREDICTIONS,
    TOPIC_MESSAGES,
    USER_CHANGES,
)
from millrace.streaming import changes, live_table
from millrace.streaming.landing import land_topics, read_landed
from millrace.streaming.live_table import LiveTable
from millrace.streaming.runner import (
    await_all,
    replay_table,
    stream_table,
    topic_source,
)
from millrace.streaming.validation import read_routed
from tests.support import (
    NOON,
    change,
    payment,
    prediction,
    collect_rows,
    stopping,
    user,
)


def message(offset: int, value: dict | str | None) -> tuple:
    return (
        offset,
        0,
        PAYMENT_TOPIC,
        0,
        None,
        json.dumps(value) if isinstance(value, dict) else value,
    )


def test_landing_resumes_without_data_loss_or_reprocessing(
    spark, deliver, source, target
):
    def run_landing():
        return land_topics(
            topic_source(spark, source), {PAYMENT_TOPIC: PAYMENT_ROW}, target
        )

    quoted_amount = message(
        1, {"op": "c", "after": {"id": "p", "amount": "12", "new": 1}, "source": 5}
    )
    deliver(
        TOPIC_MESSAGES,
        quoted_amount,
        message(2, '{"op": "c"} and more'),
        message(3, None),
    )
    assert run_landing() == {PAYMENT_TOPIC: 1}
    deliver(TOPIC_MESSAGES, quoted_amount)
    assert run_landing().total() == run_landing().total() == 0
    landed_df = read_landed(spark, target, PAYMENT_TOPIC, PAYMENT_ROW)
    assert collect_rows(
        landed_df.select("*", "record_value.*"),
        "record_offset",
        "op",
        "after.id",
        "after.amount",
    ) == [
        (1, "c", "p", None),
        (1, "c", "p", None),
        (2, None, None, None),
        (3, None, None, None),
    ]


def test_routes_parsed_values_to_validated_and_invalid_text_to_dead_letter(
    spark, deliver, source, target
):
    valid_event, invalid_event = (
        {"op": "d", "before": payment("p", "", amount)} for amount in (3, 3.0)
    )
    for offset, value in enumerate([valid_event, invalid_event]):
        deliver(TOPIC_MESSAGES, message(offset, value))
        streams.contract_split(spark, source, target)
    routed_df = read_routed(spark, target, PAYMENT_TOPIC, PAYMENT_ROW)
    assert collect_rows(
        routed_df, "route", "record_value.before.amount", "original_text", "reason"
    ) == [
        ("dead_letter", None, json.dumps(invalid_event), "bad_type"),
        ("validated", 3, None, None),
    ]


def test_late_change_does_not_overwrite_newer_row_or_restore_deleted_row(
    spark, deliver, source, target
):
    deliver(
        PAYMENT_CHANGES,
        change(5, "u", payment("p", "ann", 50)),
        change(6, "d", payment("q", "ann", 1)),
    )
    assert collect_rows(streams.merged_payments(spark, source, target)) == [
        ("p", "ann", 50, 5)
    ]
    deliver(
        PAYMENT_CHANGES,
        *(
            change(lsn, "c", payment(payment_id, "bob", 1))
            for lsn, payment_id in enumerate("pqr")
        ),
    )
    assert collect_rows(streams.merged_payments(spark, source, target)) == [
        ("p", "ann", 50, 5),
        ("r", "bob", 1, 2),
    ]


def test_deduplicates_across_restarts(spark, deliver, source, target):
    original_record = change(5, "c", payment("p", None, 1))
    deliver(PAYMENT_CHANGES, original_record)
    streams.stream_replay_removal(spark, source, target)
    deliver(
        PAYMENT_CHANGES,
        (99, *original_record[1:]),
        change(1, "d", payment("q", "ann", 2)),
    )
    deduplicated_df = streams.stream_replay_removal(spark, source, target)
    assert collect_rows(deduplicated_df) == [
        (1, "d", "q", "ann", 2),
        (5, "c", "p", None, 1),
    ]
    assert list(
        Path(target).glob("*/_checkpoint/state/*/*/*.changelog")
    ), "the state should be kept in RocksDB"


def test_ranking_includes_late_records_and_ignores_duplicates(
    spark, deliver, source, target
):
    records = {
        lsn: change(lsn, "c", payment(f"p{lsn}", "ann", lsn), lsn)
        for lsn in (1, 2, 3, 4)
    }
    deliver(PAYMENT_CHANGES, records[1], records[2], records[4])
    streams.stream_latest_payments(spark, source, target)
    deliver(PAYMENT_CHANGES, records[3], records[4])
    assert collect_rows(
        streams.stream_latest_payments(spark, source, target), "rn", "amount"
    ) == [(1, 4), (2, 3), (3, 2)]


@pytest.mark.parametrize(
    "stop",
    [
        (CommitStore, "add", False),
        (DataFrameWriter, "parquet", True),
        (CommitStore, "add", True),
    ],
)
def test_totals_retract_changed_payments_despite_mid_batch_failure(
    spark, deliver, source, target, stop
):
    """Inject a failure before the state is saved, between the state save and the table commit, or after both."""
    deliver(USER_CHANGES, change(1, "c", user("ann", "Ann")))
    deliver(
        PAYMENT_CHANGES,
        *(change(lsn, "c", payment(f"p{lsn}", "ann", 10**lsn)) for lsn in (2, 3, 4)),
    )
    assert collect_rows(streams.stream_user_totals(spark, source, target)) == [
        ("ann", "Ann", 3, 11100)
    ]
    deliver(
        USER_CHANGES,
        change(9, "c", user("bob", "Bob")),
        change(10, "c", user("eve", "Eve")),
    )
    deliver(
        PAYMENT_CHANGES,
        change(5, "u", payment("p2", "bob", 7)),
        change(6, "d", payment("p3", "ann", 0)),
    )
    with stopping(*stop), pytest.raises(StreamingQueryException):
        streams.stream_user_totals(spark, source, target)
    assert collect_rows(streams.stream_user_totals(spark, source, target)) == [
        ("ann", "Ann", 1, 10000),
        ("bob", "Bob", 1, 7),
        ("eve", "Eve", 0, 0),
    ]


def test_predictions_join_early_late_and_corrected_labels(
    spark, deliver, source, target
):
    deliver(PREDICTIONS, prediction(1))
    deliver(GROUND_TRUTH, (1, 1, NOON), (2, 1, NOON), (3, 1, NOON))
    assert collect_rows(
        streams.prediction_collect(spark, source, target), "prediction_id", "label"
    ) == [(1, 1)]
    deliver(PREDICTIONS, prediction(1), prediction(2))
    deliver(GROUND_TRUTH, (1, 0, NOON.replace(day=9)), (2, None, NOON.replace(day=9)))
    assert collect_rows(
        streams.prediction_collect(spark, source, target), "prediction_id", "label"
    ) == [(1, 0), (2, 1)]


def test_late_row_updates_its_hourly_window(spark, deliver, source, target):
    weeks_later = NOON.replace(day=25)
    deliver(PREDICTIONS, prediction(1), prediction(2, weeks_later))
    streams.stream_quality_metrics(spark, source, target)
    deliver(
        PREDICTIONS,
        prediction(1),
        prediction(3, NOON.replace(minute=59), 1.0),
        prediction(4, score=None),
    )
    assert collect_rows(streams.stream_quality_metrics(spark, source, target)) == [
        ("model", NOON, 3, 0, 1, 0.75),
        ("model", weeks_later, 1, 0, 0, 0.5),
    ]


@pytest.mark.parametrize(
    "job", [streams.stream_replay_removal, streams.stream_quality_metrics]
)
def test_batch_committed_before_crash_is_counted_exactly_once(
    spark, deliver, source, target, monkeypatch, job
):
    def crash_after(write_fn):
        def write_and_crash(*args, **kwargs):
            write_fn(*args, **kwargs)
            raise OSError("stopped")

        return write_and_crash

    def deliver_rows(*ids):
        deliver(PREDICTIONS, *map(prediction, ids))
        deliver(
            PAYMENT_CHANGES, *(change(lsn, "c", payment("p", "ann", 1)) for lsn in ids)
        )

    deliver_rows(1, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CommitStore, "add", crash_after(CommitStore.add))
        patch.setattr(live_table, "publish", crash_after(publish))
        job(spark, source, target)
    deliver_rows(2, 3)
    assert (
        sum(
            row.asDict().get("predictions", 1)
            for row in job(spark, source, target).collect()
        )
        == 3
    )


def test_single_file_is_fully_replayed_in_multiple_batches(spark, tiny_dir, target):
    batch_progress = []
    stream = replay_table(spark, tiny_dir, PAYMENT_CHANGES, 4, target)
    await_all(
        LiveTable.appending(stream, f"{target}/copy").start(),
        on_batch=batch_progress.append,
    )
    assert len(batch_progress) == 4
    assert (
        sum(progress.numInputRows for progress in batch_progress)
        == PAYMENT_CHANGES.read(spark, tiny_dir).count()
    )


def test_table_is_readable_while_stream_is_running(spark, deliver, source, target):
    deliver(USER_CHANGES, change(1, "c", user("ann", "Ann")))
    users = changes.build_mirror_table(
        stream_table(spark, source, USER_CHANGES), target
    )
    assert users.read().isEmpty()
    query = users.start(interval="100 milliseconds")
    try:
        deliver(USER_CHANGES, change(2, "u", user("ann", "Anna")))
        query.processAllAvailable()
        assert collect_rows(users.read(), "id", "name") == [("ann", "Anna")]
    finally:
        query.stop()


def test_duplicate_json_keys_use_last_value_regardless_of_whitespace(
    spark, deliver, source
):
    after = '{"id":"p","user_id":"u","amount":"x","amount":5,"meta":{"a":1,"a":2}}'
    payloads = [
        f'{{"op":"c","x":1,"x":1,"after":{after}}}',
        f'{{"op":"d","after":7,"op":"c","after":{after}}}',
    ]
    payloads += [payload.replace('"amount":"x",', "") for payload in payloads]
    payloads += [payload.replace('":', '" :') for payload in payloads]
    deliver(
        TOPIC_MESSAGES,
        *(message(*offset_and_payload) for offset_and_payload in enumerate(payloads)),
    )
    assert (
        collect_rows(streams.stream_landing(spark.newSession(), source), "op", "amount")
        == [("c", 5)] * 8
    )
    assert (
        collect_rows(streams.contract_split(spark.newSession(), source), "route")
        == [("validated",)] * 8
    )
    fields = collect_rows(
        log_audits.topic_schema_drift(spark.newSession(), source),
        "field",
        "json_type",
        "messages",
    )
    assert fields == [
        ("amount", "number", 8),
        ("id", "string", 8),
        ("meta", "object", 8),
        ("user_id", "string", 8),
    ]


def test_job_with_trigger_interval_ingests_custom_topic_until_stopped(
    spark, deliver, source, target
):
    topics = {"cdc.shop.note": "body string"}

    def send_and_wait(offset):
        deliver(
            TOPIC_MESSAGES,
            (
                offset,
                0,
                "cdc.shop.note",
                0,
                None,
                '{"op": "c", "after": {"body": "hello"}}',
            ),
        )
        spark.streams.active[0].processAllAvailable()

    deliver(TOPIC_MESSAGES, message(0, None))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_landing, spark, source, topics, target, "100 milliseconds"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        try:
            for offset in (1, 2):
                send_and_wait(offset)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_rows(future.result(), "record_offset", "op") == [(1, "c"), (2, "c")]
    assert (
        collect_rows(streams.contract_split(spark, source, topics=topics), "route")
        == [("validated",)] * 2
    )


def test_mirror_evolves_schema_for_new_tables_and_columns(
    spark, deliver, source, target
):
    def make_message(offset, table, payload):
        return offset, 0, f"cdc.public.{table}", 0, None, payload

    deliver(
        TOPIC_MESSAGES,
        make_message(0, "a", '{"op":"c","after":{"id":"1","n":1},"source":{"lsn":5}}'),
        make_message(1, "a", '{"op":"d","before":{"id":"2"},"source":{"lsn":5}}'),
        make_message(2, "junk", "not JSON"),
    )
    mirror_df = streams.schema_mirror(spark, source, target_dir=target)
    assert collect_rows(mirror_df) == [("a", "1", "id", "1"), ("a", "1", "n", "1")]
    deliver(
        TOPIC_MESSAGES,
        make_message(
            3, "a", '{"op":"u","after":{"id":"2","n":2},"source":{"lsn":"9"}}'
        ),
        make_message(
            4,
            "a",
            '{"op":"c","after":{"id":"3","n":0,"n":"x","N":{"b" : [1.0, true]},"":1,"_id":null}}',
        ),
        make_message(5, "B.é", '{"op":"r","after":{"id":"1"}}'),
    )
    mirror_df = streams.schema_mirror(spark, source, target_dir=target)
    assert collect_rows(mirror_df.where("column_name != 'id' OR row_id != '3'")) == [
        ("B.é", "1", "id", "1"),
        ("a", "1", "id", "1"),
        ("a", "1", "n", "1"),
        ("a", "3", "", "1"),
        ("a", "3", "N", '{"b":[1.0,true]}'),
        ("a", "3", "n", "x"),
    ]


def test_mirror_preserves_numeric_precision_and_keeps_last_duplicate_key_at_any_depth(
    spark, deliver, source
):
    nested = '[{"k":1, "j":"\\"\\u00e9", "k":{"m":1,"m":2.50}}, null]'
    after = f'{{"id":"1","long":12345678901234567.89,"huge":1e400,"twice":{{"k":1,"k":2}},"nested":{nested}}}'
    deliver(
        TOPIC_MESSAGES,
        message(0, f'{{"after":{{"id":"0","gone":1}},"op":"c","after":{after}}}'),
    )
    assert dict(
        collect_rows(streams.schema_mirror(spark, source), "column_name", "cell")
    ) == {
        "id": "1",
        "long": "12345678901234567.89",
        "huge": "1e400",
        "twice": '{"k":2}',
        "nested": '[{"k":{"m":2.50},"j":"\\"é"},null]',
    }


def test_late_payment_updates_subsequent_features_and_earliest_version_is_kept(
    spark, deliver, source, target
):
    def make_event(payment_id, user_id, hour):
        payload = json.dumps({"op": "c", "after": payment(payment_id, user_id, 10)})
        return hour, 0, PAYMENT_TOPIC, hour * 3_600_000, None, payload

    def compute_features():
        df = features.live_payment_features(spark, source, target)
        return collect_rows(
            df.selectExpr(
                "payment_id", "user_id", "payments_1h", "spent_24h", "gap_ms / 3600000"
            )
        )

    deliver(
        TOPIC_MESSAGES,
        make_event("a", "ann", 0),
        make_event("b", "ann", 100),
        make_event("c", "ann", 101),
        make_event("d", "bob", 123),
    )
    assert compute_features()[1:] == [
        ("b", "ann", 0, 0, 100),
        ("c", "ann", 1, 10, 1),
        ("d", "bob", 0, 0, None),
    ]
    deliver(TOPIC_MESSAGES, make_event("b", "bob", 99), make_event("a", "eve", 1))
    assert compute_features() == [
        ("a", "ann", 0, 0, None),
        ("b", "bob", 0, 0, None),
        ("c", "ann", 0, 0, 101),
        ("d", "bob", 0, 10, 24),
    ]
