"""Tests for topic inactivity alerts: breaches, recoveries and withdrawals caused by late-arriving messages."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from millrace.plans import monitors
from millrace.sources.merge_table import MergeTable
from millrace.sources.tables import TOPIC_MESSAGES
from millrace.streaming.silences import InactivityMonitor
from tests.support import collect_rows, stopping


def sent(topic: str, *timestamps_ms: int) -> list[tuple]:
    return [(ts, 0, topic, ts, None, None) for ts in timestamps_ms]


def test_each_inactivity_gap_emits_one_breach_and_one_resolution_across_restarts(
    spark, deliver, source, target
):
    def run_monitor():
        alerts = monitors.silence_alerts(spark, source, target, 10, {"slow": 1000})
        return collect_rows(
            alerts, "last_ms", "breach_ms", "recovered_ms", "status", "silent_ms"
        )

    def read_events():
        return collect_rows(
            InactivityMonitor(spark, f"{target}/watch", 10, {"slow": 1000}).events(),
            "last_ms",
            "event",
        )

    deliver(TOPIC_MESSAGES, *sent("fast", -10, 0, 0), *sent("slow", 11))
    assert (run_monitor(), read_events()) == (
        [(0, 10, None, "open", 11)],
        [(0, "breach")],
    )
    deliver(TOPIC_MESSAGES, *sent("fast", 50), *sent("slow", 60))
    with stopping(MergeTable, "merge", after=True), pytest.raises(
        StreamingQueryException
    ):
        run_monitor()
    assert (run_monitor(), read_events()) == (
        [(0, 10, 50, "recovered", 50)],
        [(0, "breach"), (0, "recovery")],
    )
    deliver(TOPIC_MESSAGES, *sent("fast", 10, 45))
    assert run_monitor() == [(10, 20, 45, "recovered", 35)]
    assert read_events()[2:] == [(0, "withdrawal"), (10, "breach"), (10, "recovery")]
    with pytest.raises(ValueError, match="other limits"):
        monitors.silence_alerts(spark, source, target)


def test_running_monitor_alerts_once_when_no_messages_arrive(
    spark, deliver, source, target
):
    read_stalls = InactivityMonitor(spark, f"{target}/watch", 4000).stalls

    @contextmanager
    def run_monitor_until(min_events):
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(
                monitors.silence_alerts,
                spark,
                source,
                target,
                4000,
                interval="200 milliseconds",
            )
            try:
                yield
                deadline = time.monotonic() + 120
                while (
                    read_stalls().count() < min_events
                    and not future.done()
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.2)
                for query in spark.streams.active:
                    query.processAllAvailable()
            finally:
                for query in spark.streams.active:
                    query.stop()
        future.result()

    deliver(TOPIC_MESSAGES, *sent("any", 0))
    with run_monitor_until(1):
        pass
    with run_monitor_until(read_stalls().count() + 1):
        deliver(TOPIC_MESSAGES, *sent("any", 1))
    events = [event for _, event in collect_rows(read_stalls(), "at_ms", "event")]
    assert (
        len(events) >= 2
        and events == (["breach", "recovery"] * len(events))[: len(events)]
    )
