"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from millrace.operators.changelog import RECORD_KEY, deduplicate_records
from millrace.plans import (
    change_logs,
    drift,
    log_audits,
    payments,
    profiles,
    quality,
    sheets,
)
from millrace.sources.tables import PAYMENT_CHANGES, PAYMENT_ROW, TOPIC_MESSAGES
from millrace.streaming.landing import parse_envelopes
from millrace.streaming.validation import validate
from tests.support import get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_unused_nested_fields_are_pruned(spark, tiny_dir):
    plan = get_physical_plan(change_logs.user_record_count(spark, tiny_dir))
    assert "ReadSchema: struct<record_value:struct<after:struct<id:string>>>" in plan
    assert "connector" not in get_physical_plan(
        payments.current_user_latest_payments(spark, tiny_dir)
    )


def test_payment_series_applies_partial_top_n_before_single_shuffle(spark, tiny_dir):
    plan = get_physical_plan(payments.payment_series(spark, tiny_dir))
    assert "row_number(), 3, Partial" in plan and count_shuffles(plan) == 1


def test_drift_period_filters_are_pushed_down(spark, tiny_dir):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts",
        get_physical_plan(drift.numeric_drift_distance(spark, tiny_dir)),
    )


def test_preview_avoids_global_sort(spark, tiny_dir):
    plan = get_physical_plan(profiles.preview(spark, tiny_dir))
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0


def test_each_message_is_parsed_once(spark, tiny_dir):
    messages_df = TOPIC_MESSAGES.read(spark, tiny_dir)
    drift_df = log_audits.topic_schema_drift(spark, tiny_dir)
    for parsed_df in (
        parse_envelopes(messages_df, PAYMENT_ROW),
        validate(messages_df, PAYMENT_ROW),
        drift_df,
    ):
        assert (
            get_physical_plan(parsed_df).count("from_json") == 1
            and get_physical_plan(parsed_df).count("parseJson") <= 1
        )


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (log_audits.heavy_payers, 1),
        (profiles.clean_and_describe, 1),
        (quality.check_correlation, 1),
        (quality.check_entropy, 1),
        (quality.check_mutual_information, 2),
        (sheets.infer_column_types, 1),
    ],
)
def test_columns_share_scans_without_python_udfs_or_cross_joins(
    spark, tiny_dir, job, scans
):
    plan = get_physical_plan(job(spark, tiny_dir))
    assert plan.count("ReadSchema") == scans
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_deduplication_and_partitioning_by_day_share_one_shuffle(spark, tiny_dir):
    changes_df = PAYMENT_CHANGES.read(spark, tiny_dir).selectExpr(
        "*", "record_timestamp div 86400000 AS day"
    )
    assert (
        count_shuffles(
            get_physical_plan(
                deduplicate_records(changes_df, "day").sortWithinPartitions("day")
            )
        )
        == 1
    )


def test_deduplication_and_ordering_share_one_sort(spark, tiny_dir):
    changes_df = PAYMENT_CHANGES.read(spark, tiny_dir).selectExpr(
        "*", "record_timestamp div 86400000 AS day"
    )
    plan = get_physical_plan(
        deduplicate_records(changes_df, "day").sortWithinPartitions("day", *RECORD_KEY)
    )
    assert re.findall(r"^\(\d+\) (Sort|\w*Aggregate)\b", plan, re.MULTILINE) == ["Sort"]
