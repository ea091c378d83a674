"""Tests for contract versioning, dead-letter replay and warehouse loading. All messages are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from millrace import cli
from millrace.functions.times import DAY_MS
from millrace.plans import contracts
from millrace.plans.contracts import ALL_VERSIONS, FIRST_VERSIONS
from millrace.plans.contracts_sql import WAREHOUSE_DAYS
from millrace.sources.commit_log import CommitLog
from millrace.sources.daily_table import DailyTable
from millrace.sources.evolving_table import EvolvingTable
from millrace.sources.storage import read_table
from millrace.sources.tables import PAYMENT_TOPIC, TOPIC_MESSAGES, USER_TOPIC
from millrace.streaming.contracts import ContractedTopic
from millrace.streaming.runner import stream_table
from millrace.streaming.service_gate import LatencySla
from millrace.streaming.validation import Contract
from tests.support import assert_matches_sql, payment, collect_rows, stopping

OUTCOME_COLUMNS = (
    "record_offset",
    "route",
    "first_reason",
    "reason",
    "contract_version",
    "amount",
)


def paid(offset: int, amount: object, day: int = 0, lag_ms: int = 0) -> tuple:
    envelope = {
        "op": "c",
        "after": payment(f"p{offset}", "ann", amount),
        "source": {"ts_ms": day * DAY_MS - lag_ms},
    }
    return offset, 0, PAYMENT_TOPIC, day * DAY_MS, None, json.dumps(envelope)


def test_replay_recovers_valid_dead_letters_once_without_rereading_topics(
    spark, deliver, source, target
):
    deliver(TOPIC_MESSAGES, paid(0, 5), paid(1, 2**40), paid(1, 2**40), paid(2, "7"))
    initial_rows = collect_rows(
        contracts.dead_letter_replay(spark, source, target, FIRST_VERSIONS),
        *OUTCOME_COLUMNS,
    )
    with stopping(CommitLog, "claim"), pytest.raises(OSError):
        contracts.adopt_contracts(spark, target)
    assert (
        collect_rows(
            contracts.adopt_contracts(spark, target, FIRST_VERSIONS), *OUTCOME_COLUMNS
        )
        == initial_rows
    )
    with stopping(CommitLog, "claim", after=True), pytest.raises(OSError):
        contracts.adopt_contracts(spark, target)
    paths_before_retry = sorted(Path(target).rglob("*"))
    assert collect_rows(contracts.adopt_contracts(spark, target), *OUTCOME_COLUMNS) == [
        (0, "validated", None, None, 1, 5),
        *[(1, "validated", "bad_type", None, 2, 2**40)] * 2,
        (2, "dead_letter", "bad_type", "bad_type", None, None),
    ]
    assert sorted(Path(target).rglob("*")) == paths_before_retry
    typed_df = read_table(spark, target, PAYMENT_TOPIC).select(
        "record_value.after.amount", "original_text"
    )
    assert collect_rows(typed_df) == [
        (5, None),
        (2**40, None),
        (2**40, None),
        (None, paid(2, "7")[-1]),
    ]

    deliver(TOPIC_MESSAGES, paid(3, 5), paid(4, 2**40))
    final_rows = collect_rows(
        contracts.dead_letter_replay(spark, source, target), *OUTCOME_COLUMNS
    )
    assert final_rows[-2:] == [(3, *final_rows[0][1:]), (4, *final_rows[1][1:])]


def test_batch_in_flight_during_replay_is_picked_up_by_next_replay(
    spark, deliver, source, target, monkeypatch
):
    def adopt_then_append(table, df, batch_id, original_append=EvolvingTable.append):
        topic.adopt(ALL_VERSIONS[PAYMENT_TOPIC])
        original_append(table, df, batch_id)

    deliver(TOPIC_MESSAGES, paid(0, 2**40))
    topic = ContractedTopic(spark, target, PAYMENT_TOPIC)
    topic.adopt(FIRST_VERSIONS[PAYMENT_TOPIC])
    monkeypatch.setattr(EvolvingTable, "append", adopt_then_append)
    assert collect_rows(
        topic.follow(stream_table(spark, source, TOPIC_MESSAGES)).catch_up(), "route"
    ) == [("dead_letter",)]
    topic.replay()
    assert collect_rows(topic.table().read(), "route") == [("validated",)]
    with pytest.raises(ValueError, match="other versions"):
        topic.adopt([Contract("id string")])


def test_cli_accepts_contract_versions(spark, deliver, source, target):
    deliver(TOPIC_MESSAGES, paid(0, None), paid(1, "7"))
    versions = {
        PAYMENT_TOPIC: [
            {"row": "amount int"},
            {"row": "amount int", "optional": ["amount"]},
        ]
    }
    assert (
        cli.main(
            [
                "dead_letter_replay",
                source,
                "--contracts",
                json.dumps(versions),
                "--output",
                target,
            ]
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(target), "first_reason", "reason") == [
        ("bad_type",) * 2,
        ("missing_field", None),
    ]


def test_late_messages_publish_and_retract_only_affected_days(
    spark, deliver, source, target
):
    def run_job(**options):
        daily_df = contracts.contract_to_warehouse(spark, source, target, **options)
        return daily_df, [
            row[1]
            for row in collect_rows(
                daily_df.where(daily_df.topic == PAYMENT_TOPIC), "day", "warehouse_rows"
            )
        ]

    user_envelope = {
        "op": "c",
        "after": dict.fromkeys(("id", "name", "email", "address"), "ann"),
        "source": {"ts_ms": 0},
    }
    deliver(TOPIC_MESSAGES, (0, 0, USER_TOPIC, 0, None, json.dumps(user_envelope)))
    deliver(TOPIC_MESSAGES, paid(0, 1), paid(1, 2, 1), paid(2, 3, 2, 10**6))
    assert run_job()[1] == [1, 1, 0]
    initial_files = set(
        read_table(spark, f"{target}/warehouse", PAYMENT_TOPIC).inputFiles()
    )

    deliver(
        TOPIC_MESSAGES,
        paid(3, 4, 1, 300_001),
        *(paid(offset, 5, 2, 300_000) for offset in [4, *range(4, 23)]),
    )
    with stopping(DailyTable, "replace_days", after=True), pytest.raises(OSError):
        run_job()
    daily_df, published_counts = run_job()
    assert published_counts == [1, 0, 20]
    assert_matches_sql(daily_df, WAREHOUSE_DAYS, source)
    assert (
        len(
            initial_files
            & set(read_table(spark, f"{target}/warehouse", PAYMENT_TOPIC).inputFiles())
        )
        == 1
    )
    assert (
        collect_rows(read_table(spark, f"{target}/models", "user_latest_payments"))
        == [("ann", 5)] * 3
    )
    assert run_job(levels={PAYMENT_TOPIC: LatencySla(min_percent=50)})[1] == [1, 2, 20]
