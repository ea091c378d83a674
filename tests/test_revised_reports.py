"""Tests that late-arriving data updates reports and serving tables at a cost independent of their history size."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millrace.features.recent_activity import RecentActivity
from millrace.plans import model_quality, monitors
from millrace.plans.model_quality_sql import REPORT_REVISIONS
from millrace.session import new_checkpoint_dir
from millrace.sources.daily_table import DailyTable
from millrace.sources.merge_table import MergeTable
from millrace.sources.storage import table_path
from millrace.sources.tables import GROUND_TRUTH, PREDICTIONS
from millrace.streaming.model_monitor import ModelMonitor
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    prediction,
    rows_moved,
    collect_rows,
    stopping,
)


def day(offset: int) -> datetime:
    return datetime(2024, 1, 1, 12) + timedelta(days=offset)


def test_incremental_nightly_runs_match_full_run_despite_failure(
    spark, data_dir, target
):
    def run_report(run_day):
        return model_quality.report_revisions(
            spark, data_dir, target, run_day and date(2024, 1, run_day)
        )

    initial_rows = collect_rows(run_report(17))
    assert (
        max(row[0] for row in initial_rows) == date(2024, 1, 17)
        and collect_rows(run_report(3)) == initial_rows
    )
    with stopping(MergeTable, "merge", after=True), pytest.raises(OSError):
        run_report(19)
    assert max(row[0] for row in collect_rows(run_report(18))) == date(2024, 1, 19)
    revisions = run_report(None)
    assert_matches_sql(revisions, REPORT_REVISIONS, data_dir)
    alerts = spark.read.json(f"{target}/alerts")
    assert collect_rows(alerts, "alert_change") == collect_rows(
        revisions.select("alert_change").dropna()
    )
    assert set(collect_rows(alerts, "alert_change")) == {("raised",), ("withdrawn",)}


def test_corrected_label_withdraws_next_day_alert(spark, deliver, source):
    deliver(PREDICTIONS, prediction(1, day(0)), prediction(2, day(1)))
    deliver(
        GROUND_TRUTH,
        (1, 1, day(0)),
        (2, 0, day(-3)),
        (1, 0, day(5)),
        (1, 0, day(6)),
        (2, None, day(7)),
    )
    revisions = model_quality.report_revisions(spark, source)
    assert collect_rows(
        revisions.selectExpr(
            "day(run_day)", "day(day)", "revision", "tp", "fp", "alert_change"
        )
    ) == [
        (1, 1, 1, 1, 0, None),
        (2, 2, 1, 0, 1, "raised"),
        (6, 1, 2, 0, 1, None),
        (6, 2, 2, 0, 1, "withdrawn"),
    ]


def test_monitor_rewrites_only_affected_days(
    spark, deliver, source, target, split_hot_keys
):
    def run_monitor():
        return monitors.model_monitor(spark, source, target)

    def count_rewritten_files(current_df, previous_df):
        return len(set(current_df.inputFiles()) - set(previous_df.inputFiles()))

    columns = {
        "prediction_id": "id",
        "ts": "timestampadd(DAY, id div 1000, timestamp_ntz'2024-01-01')",
        "score": "id",
    }
    columns |= {"model_name": "'model'", "prediction": "1"}
    df = spark.range(40_000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in columns.items())
    )
    df.withColumn("score", df.score / 40_000).coalesce(1).write.parquet(
        table_path(source, PREDICTIONS.name)
    )
    deliver(GROUND_TRUTH, (5000, 1, day(6)), (8000, 0, day(9)))
    first_report = run_monitor()
    assert collect_rows(first_report.where("performance_alert"), "day") == [
        (day(8).date(),)
    ]

    deliver(GROUND_TRUTH, (5000, 0, day(50)))
    with rows_moved(spark) as io_metrics:
        second_report = run_monitor()
    assert (
        io_metrics["read"] < 4000
        and count_rewritten_files(second_report, first_report) == 2
    )
    assert (
        ModelMonitor(spark, target)
        .alerts.read()
        .where("kind = 'performance_alert'")
        .isEmpty()
    )

    deliver(PREDICTIONS, prediction(-1, day(20), 0.1))
    with stopping(MergeTable, "merge", after=True), pytest.raises(
        StreamingQueryException
    ):
        run_monitor()
    with stopping(DailyTable, "replace_days", after=True), pytest.raises(OSError):
        run_monitor()
    third_report = run_monitor()
    assert count_rewritten_files(third_report, second_report) == 8
    assert_same_rows(
        third_report.collect(),
        monitors.model_monitor(spark, source, batches=1).collect(),
    )


def test_lookup_of_few_random_keys_reads_only_matching_pages(spark, target):
    df = spark.range(400_000).selectExpr("md5(string(id)) AS key")
    table = MergeTable(spark, target, df.schema, lambda stored_df: stored_df, key="key")
    table.merge(df, 0)
    keys_df = spark.range(399_990, 400_010).selectExpr("md5(string(id)) AS key")
    with rows_moved(spark) as io_metrics:
        assert table.lookup(keys_df).count() == 10
    assert io_metrics["read"] < 25_000


def test_hot_key_batch_reads_only_last_day_and_cleans_up_scratch_tables(
    spark, target, split_hot_keys
):
    def make_hourly_payments(start, end):
        columns = (
            "md5(string(id)) payment_id",
            "'hot' user_id",
            "1 amount",
            "id * 3600000 paid_ms",
        )
        return spark.range(start, end).selectExpr(
            *columns, "0 record_partition", "id record_offset"
        )

    spark.conf.set("spark.millrace.skew.sliceRows", "25000")
    activity = RecentActivity(spark, target, 1, 24)
    activity.apply(make_hourly_payments(0, 50_000), 0)
    activity.apply(make_hourly_payments(50_000, 50_001), 1)
    with rows_moved(spark) as io_metrics:
        activity.apply(make_hourly_payments(50_100, 50_102), 2)
    assert io_metrics["read"] < 5000 and io_metrics["written"] < 100
    features = (
        activity.read()
        .where("paid_ms >= 50000 * 3600000L")
        .selectExpr("payments_24h", "gap_ms div 3600000")
    )
    assert collect_rows(features) == [(0, 100), (1, 1), (24, 1)]
    assert not list(
        Path(new_checkpoint_dir(spark, "any").removeprefix("file:")).parent.glob(
            "scratch-*"
        )
    )
