"""Publish a validated topic to the warehouse, holding back the days that miss the latency SLA."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import DAY_MS, epoch_ms_to_date
from millrace.monitoring.delivery import COMMIT_TIME_COLUMN, HELD, PUBLISHED
from millrace.operators.changelog import (
    count_records,
    use_small_splits,
    deduplicate_records,
)
from millrace.sources.daily_table import (
    DailyTable,
    collect_epoch_days,
    build_day_filter,
)
from millrace.sources.evolving_table import ARRIVAL_BATCH_COLUMN, EvolvingTable
from millrace.sources.storage import table_path
from millrace.streaming.landing import LOG_COLUMNS
from millrace.streaming.validation import VALIDATED

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LatencySla:
    """At least ``min_percent`` of a day's valid messages must be sent within ``max_lag_ms`` of their commit."""

    max_lag_ms: int = 300_000
    min_percent: float = 95


class SlaGate:
    """Maintains a topic's ``warehouse`` table in ``folder``, along with each day's SLA result in ``verdicts``."""

    def __init__(
        self, spark: SparkSession, folder: str, topic: str, level: LatencySla
    ) -> None:
        self._topic, self._level = topic, level
        self.warehouse = DailyTable(spark, table_path(folder, topic))
        self.verdicts = DailyTable(spark, table_path(f"{folder}/verdicts", topic))

    def publish(self, landing_table: EvolvingTable) -> None:
        """Re-evaluate each day with new or revalidated messages since the last call, and publish or retract it.

        ``landing_table`` is the table of a ``ContractedTopic``. The warehouse is committed last, together with the
        progress checkpoint, so an interrupted call is safe to retry. Changing the SLA re-evaluates all days.
        """
        sla_config = [self._level.max_lag_ms, self._level.min_percent]
        progress = {
            "batch": landing_table.last_batch(),
            "version": len(landing_table.details["versions"]),
            "level": sla_config,
        }
        checkpoint = self.warehouse.progress()
        if checkpoint == progress:
            return
        df = landing_table.read().where(
            F.col(ARRIVAL_BATCH_COLUMN) <= progress["batch"]
        )
        df = pending_df = df.withColumn(
            "day", epoch_ms_to_date(F.col("record_timestamp"))
        )
        if checkpoint.get("level") == sla_config:
            pending_df = df.where(
                f"{ARRIVAL_BATCH_COLUMN} > {checkpoint['batch']} OR judged_under > {checkpoint['version']}"
            )
        affected_days = collect_epoch_days(pending_df)
        # The timestamp range predicate lets the scan skip files from other days.
        time_range = (
            min(affected_days, default=0) * DAY_MS,
            (max(affected_days, default=0) + 1) * DAY_MS - 1,
        )
        messages = df.where(
            F.col("record_timestamp").between(*time_range)
            & build_day_filter(affected_days)
        )
        self.verdicts.replace_days(
            evaluate_daily_sla(messages, self._level), affected_days
        )
        passing_days = collect_epoch_days(
            self.verdicts.read(affected_days).where(F.col("status") == PUBLISHED)
        )
        if held_days := affected_days - passing_days:
            log.warning(
                "%s: held back %d of %d revised days",
                self._topic,
                len(held_days),
                len(affected_days),
            )
        valid_df = messages.where(
            (F.col("route") == VALIDATED) & build_day_filter(passing_days)
        ).select(*LOG_COLUMNS, "day")
        with use_small_splits(valid_df.sparkSession):
            self.warehouse.replace_days(
                deduplicate_records(valid_df, "day"), affected_days, progress
            )


def evaluate_daily_sla(messages: DataFrame, level: LatencySla) -> DataFrame:
    """Aggregate routed messages by ``day`` into ``validated``, ``dead_letters`` and ``on_time`` counts and a status."""
    flagged_df = messages.withColumn(
        "is_on_time",
        F.col(COMMIT_TIME_COLUMN) >= F.col("record_timestamp") - level.max_lag_ms,
    )
    daily_counts = (
        count_records(flagged_df, ["day", "route", "is_on_time"])
        .groupBy("day")
        .agg(
            F.expr(f"sum(IF(route = '{VALIDATED}', records, 0)) AS validated"),
            F.expr(f"sum(IF(route = '{VALIDATED}', 0, records)) AS dead_letters"),
            F.expr("sum(IF(is_on_time, records, 0)) AS on_time"),
        )
    )
    meets_sla = (F.col("validated") > 0) & (
        F.col("on_time") * 100 >= F.col("validated") * level.min_percent
    )
    return daily_counts.withColumn(
        "status", F.when(meets_sla, PUBLISHED).otherwise(HELD)
    )
