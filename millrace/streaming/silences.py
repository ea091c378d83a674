"""Monitor topic freshness: emit one breach when a topic becomes inactive and one recovery when it resumes.

Event time is the latest timestamp across all topics, so alerts depend only on the messages. If every topic is inactive,
event time stops advancing and no batch is triggered, so a running monitor also keeps a processing-time timer.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from millrace.functions.times import HOUR_MS
from millrace.operators.frames import local_frame
from millrace.session import with_settings
from millrace.sources.batches import batch_name, is_published, publish, read_batches
from millrace.sources.files import create_if_absent
from millrace.sources.merge_table import MergeTable
from millrace.streaming.live_table import LiveTable
from millrace.streaming.runner import start

EVENT_SCHEMA = "topic string, last_ms bigint, event string, at_ms bigint"
STALL_SCHEMA = "event string, at_ms bigint"

_ALL_TOPICS = "all topics"


class InactivityMonitor:
    """Detects when the gap from a message to the next one, or else to current event time, exceeds the topic's limit.

    The state holds each topic's intervals of continuous activity, so it grows with alerts rather than messages, and
    late messages are never dropped. ``topic_limits`` overrides ``limit_ms`` for individual topics.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit_ms: int = HOUR_MS,
        topic_limits: Mapping[str, int] | None = None,
    ) -> None:
        topic_limits = dict(sorted((topic_limits or {}).items()))
        self._spark = spark
        self._folder = folder
        self._least_limit = min([limit_ms, *topic_limits.values()])
        if self._least_limit <= 0:
            raise ValueError("a limit must be positive")
        if not create_if_absent(
            spark, f"{folder}/limits.json", json.dumps([limit_ms, topic_limits])
        ):
            raise ValueError(f"{folder} holds a watch with other limits")
        limit_overrides = (
            F.when(F.col("topic") == topic, limit)
            for topic, limit in topic_limits.items()
        )
        self._limit = F.coalesce(*limit_overrides, F.lit(limit_ms))
        interval_schema = StructType.fromDDL(
            "topic string, first_ms bigint, last_ms bigint"
        )
        self._stretches = MergeTable(
            spark, f"{folder}/stretches", interval_schema, self._joined_up, expire=True
        )

    def follow(self, messages: DataFrame, interval: str | None = None) -> DataFrame:
        """Run until caught up or, given a trigger ``interval``, until stopped; then return ``silences``."""
        intervals_df = messages.selectExpr(
            "topic", "record_timestamp AS first_ms", "record_timestamp AS last_ms"
        )
        table = LiveTable(
            intervals_df, self._folder, self._apply, self._has, self.silences
        )
        if not interval:
            return table.catch_up()
        with ExitStack() as stack:
            stack.callback((monitor_query := table.start(interval)).stop)
            stack.callback((timer_query := self._start_timer(interval)).stop)
            while not monitor_query.awaitTermination(
                1
            ) and not timer_query.awaitTermination(1):
                continue
        return self.silences()

    def silences(self) -> DataFrame:
        """Return one row per gap: topic, ``last_ms``, ``breach_ms``, ``recovered_ms``, status and ``silent_ms``."""
        return self._gaps(self._stretches.read())

    def events(self) -> DataFrame:
        """Read each gap's JSON events: ``breach``, ``recovery`` and, if late data invalidates it, ``withdrawal``."""
        return read_batches(self._spark, f"{self._folder}/events", EVENT_SCHEMA, "json")

    def stalls(self) -> DataFrame:
        """Read the JSON ``breach`` and ``recovery`` events for the whole stream, based on processing time."""
        return read_batches(self._spark, f"{self._folder}/stalls", STALL_SCHEMA, "json")

    def _has(self, batch_id: int) -> bool:
        return is_published(self._spark, f"{self._folder}/events", batch_name(batch_id))

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch and emit events by diffing the gaps before and after it. A retry produces the same diff."""
        self._pulse(batch_id)
        self._stretches.merge(batch_df, batch_id)
        previous_gaps = self._gaps(self._stretches.read(before=batch_id)).selectExpr(
            "topic", "last_ms", "status AS was"
        )
        events_expr = """stack(3,
            was IS NULL, 'breach', breach_ms,
            status = 'recovered' AND was IS DISTINCT FROM 'recovered', 'recovery', recovered_ms,
            status IS NULL, 'withdrawal', NULL
        ) AS (happened, event, at_ms)"""
        diff_df = (
            self.silences()
            .join(previous_gaps, ["topic", "last_ms"], "full")
            .selectExpr("topic", "last_ms", events_expr)
        )
        self._record(diff_df.where("happened").drop("happened"), "events", batch_id)

    def _joined_up(self, intervals_df: DataFrame) -> DataFrame:
        """Sessionize activity by merging intervals that are no more than the topic's limit apart.

        Intervals are pre-aggregated before the shuffle into start-time buckets as wide as the limit, so even the
        busiest topic sends only one row per bucket to the window function.
        """
        bounds = F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
        buckets_df = intervals_df.groupBy(
            "topic", F.col("first_ms") - F.pmod("first_ms", self._limit)
        ).agg(*bounds)
        topic_window = Window.partitionBy("topic").orderBy("first_ms")
        previous_end_ms = F.max("last_ms").over(
            topic_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = buckets_df.withColumn(
            "after_silence", F.col("first_ms") - self._limit > previous_end_ms
        )
        sessionized_df = flagged_df.withColumn(
            "number", F.count_if("after_silence").over(topic_window)
        )
        return sessionized_df.groupBy("topic", "number").agg(*bounds).drop("number")

    def _gaps(self, intervals_df: DataFrame) -> DataFrame:
        next_start_ms = F.lead("first_ms").over(
            Window.partitionBy("topic").orderBy("first_ms")
        )
        max_event_time_ms = F.lit(intervals_df.agg(F.max("last_ms")).first()[0])
        gaps = intervals_df.select(
            "topic",
            "last_ms",
            (F.col("last_ms") + self._limit).alias("breach_ms"),
            next_start_ms.alias("recovered_ms"),
            F.when(next_start_ms.isNull(), "open")
            .otherwise("recovered")
            .alias("status"),
            (F.coalesce(next_start_ms, max_event_time_ms) - F.col("last_ms")).alias(
                "silent_ms"
            ),
        )
        return gaps.where(F.col("silent_ms") > self._limit)

    def _pulse(self, heartbeat_id: int | str) -> None:
        create_if_absent(
            self._spark, f"{self._folder}/pulses/{heartbeat_id}", _ALL_TOPICS
        )

    def _start_timer(self, interval: str) -> StreamingQuery:
        """Start a query over the per-batch heartbeat files, with keyed state that times out after the smallest limit."""
        limit_ms = self._least_limit

        def detect_stall(
            key: tuple, heartbeats: Iterable[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            is_stalled = state.hasTimedOut
            was_stalled = state.exists and state.get[0]
            state.update((is_stalled,))
            if not is_stalled:
                state.setTimeoutDuration(limit_ms)
            if is_stalled != was_stalled:
                event = "breach" if is_stalled else "recovery"
                yield pd.DataFrame(
                    {"event": [event], "at_ms": [state.getCurrentProcessingTimeMs()]}
                )

        def write_stall_events(batch_df: DataFrame, batch_id: int) -> None:
            if events := batch_df.collect():
                self._record(
                    local_frame(self._spark, events, STALL_SCHEMA), "stalls", batch_id
                )

        # The initial heartbeat starts the timer even if no message ever arrives.
        self._pulse("start")
        session = with_settings(self._spark, {"spark.sql.shuffle.partitions": "1"})
        heartbeats = session.readStream.text(f"{self._folder}/pulses").groupBy("value")
        stalls_df = heartbeats.applyInPandasWithState(
            detect_stall,
            STALL_SCHEMA,
            "stalled boolean",
            "update",
            "ProcessingTimeTimeout",
        )
        writer = stalls_df.writeStream.outputMode("update").foreachBatch(
            write_stall_events
        )
        return start(session, writer, f"{self._folder}/stalls", interval)

    def _record(self, df: DataFrame, subfolder: str, batch_id: int) -> None:
        folder = f"{self._folder}/{subfolder}"
        if not is_published(self._spark, folder, batch_name(batch_id)):
            publish(df, folder, batch_name(batch_id), format="json", compression="none")
