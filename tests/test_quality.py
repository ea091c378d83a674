"""Test data quality checks against known values, along with profiling and persisted results."""

from __future__ import annotations

import json
import math
import statistics
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from millrace.monitoring.check_history import group_incidents
from millrace.operators import joins
from millrace.plans import profiles, profiles_sql
from millrace.quality import keys, profile
from millrace.quality.daily_summaries import (
    compute_cumulative_metrics,
    compute_daily_summaries,
)
from millrace.quality.data_tests import (
    AcceptedValues,
    NotEmpty,
    NotNull,
    Relationship,
    Unique,
    run_tests,
)
from millrace.sources.storage import write_table
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    rows_moved,
    collect_rows,
)

LN_2 = round(math.log(2), 6)


def test_data_tests_count_violations(frame):
    child_df = frame(
        [(1, {"kind": "a"}), (1, {"kind": "z"}), (7, None), (None, None)],
        "id int, info struct<kind string>",
    )
    tables = {
        "child": child_df,
        "parent": frame([(7,), (7,), (None,)], "id int"),
        "none": child_df.limit(0),
    }
    tests = [
        NotNull("info.kind"),
        Unique("id"),
        AcceptedValues("info.kind", ["a"]),
        Relationship("id", "parent", "id"),
    ]
    report = run_tests(
        tables, {"child": [*tests, NotEmpty()], "none": [*tests, NotEmpty()]}
    )
    assert [outcome.failures for outcome in report.outcomes] == [
        2,
        1,
        1,
        2,
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    assert (
        collect_rows(NotEmpty().offenders(tables["none"])) == [(0,)]
        and NotEmpty().offenders(child_df).isEmpty()
    )


def plain_entropy(values):
    return -sum(
        count / len(values) * math.log(count / len(values))
        for count in Counter(values).values()
    )


def reference_mutual_information(a, b):
    pairs = [pair for pair in zip(a, b, strict=True) if None not in pair]
    return (
        sum(map(plain_entropy, zip(*pairs, strict=True))) - plain_entropy(pairs)
        if pairs
        else None
    )


def test_describe_interpolates_quartiles_and_includes_empty_columns(frame):
    df = frame([(value, math.nan) for value in (1, 2, 3, 4)], "x int, blank double")
    blank_stats, x_stats = collect_rows(profile.describe(df, ["x", "blank"]))
    assert blank_stats == ("blank", 0, *[None] * 7)
    assert x_stats == pytest.approx(
        ("x", 4, 2.5, statistics.stdev([1, 2, 3, 4]), 1, 1.75, 2.5, 3.25, 4)
    )


def test_candidate_keys_are_minimal_and_distinguish_null_from_empty_string(frame):
    rows = [(i, [None, ""][i % 2], i // 2 % 2, i // 4, 0) for i in range(8)]
    df = frame(rows, "serial int, a string, b int, c int, constant int")
    assert collect_rows(keys.find_candidate_keys(df, df.columns)) == [
        ("a,b,c", 3, 8, True),
        ("serial", 1, 8, True),
    ]


def test_cumulative_stddev_avoids_catastrophic_cancellation(frame):
    values = [1e9 + offset for offset in (0.0, 0.5, 1.0, 2.5, 2.0)]
    df = frame(
        [(date(2024, 1, 1 + index // 2), value) for index, value in enumerate(values)],
        "day date, x double",
    )
    stddevs = [
        row[1]
        for row in collect_rows(
            compute_cumulative_metrics(compute_daily_summaries(df, ["x"])), "day", "std"
        )
    ]
    assert stddevs == pytest.approx(
        [statistics.stdev(values[:size]) for size in (2, 4, 5)]
    )


def test_reloading_a_day_overwrites_only_its_summary_partition(
    spark, tiny_dir, tmp_path
):
    profiles.incremental_column_metrics(
        spark, tiny_dir, str(tmp_path), until=date(2024, 1, 20)
    )
    existing_files = set(tmp_path.glob("*/day=2024-01-0*/*.parquet"))
    metrics_df = profiles.incremental_column_metrics(
        spark, tiny_dir, str(tmp_path), since=date(2024, 1, 20)
    )
    assert existing_files and existing_files == set(
        tmp_path.glob("*/day=2024-01-0*/*.parquet")
    )
    assert_matches_sql(metrics_df, profiles_sql.METRICS_TO_DATE, tiny_dir)


@pytest.mark.parametrize(
    ("narrow_bytes", "words"),
    [(1 << 30, 1), (0, 1 << 20), (0, 1)],
    ids=["narrow", "screened", "full screen"],
)
def test_profile_counts_nulls_nans_and_nested_duplicates_exactly(
    frame, monkeypatch, narrow_bytes, words
):
    monkeypatch.setattr(profile, "NARROW_ROW_BYTES", narrow_bytes)
    monkeypatch.setattr(joins, "SCREEN_WORDS", words)
    duplicate_rows = [(None,) * 4] * 3 + [
        (1, 1, math.nan, {"text": "", "x": math.nan})
    ] * 2
    duplicate_rows += [(2, 2, zero, {"text": "a", "x": zero}) for zero in (0.0, -0.0)]
    # Hashing skips nulls, so each of these rows has a hash collision with another row.
    colliding_rows = [
        (3, None, None, None),
        (None, 3, None, None),
        (None, None, None, {"text": None, "x": None}),
    ]
    unique_rows = [(i, None, math.nan, {"text": "A", "x": 0.0}) for i in range(10, 210)]
    df = frame(
        duplicate_rows + colliding_rows + unique_rows,
        "a int, `b.c` int, _hash double, _lone struct<text string, x double>",
    )
    metric_columns = "missing", "row_count", "duplicate_rows"
    actual = collect_rows(
        profile.profile_table(df.repartition(3)), "position", *metric_columns
    )
    assert actual == [
        (1, 5, 210, 4),
        (2, 205, 210, 4),
        (3, 208, 210, 4),
        (4, 5, 210, 4),
    ]
    assert (
        collect_rows(profile.profile_table(df.limit(0)), *metric_columns)
        == [(0, 0, 0)] * 4
    )


def test_profile_uses_group_by_equality_for_maps_and_collated_strings(frame):
    raw_df = frame(
        [("a", "b", "x"), ("b", "a", "X"), ("a", "c", "x")],
        "first string, second string, text string",
    )
    df = raw_df.selectExpr(
        "map(first, 1, second, 1) AS cells", "collate(text, 'UTF8_LCASE') AS text"
    )
    assert (
        collect_rows(profile.profile_table(df), "row_count", "duplicate_rows")
        == [(3, 1)] * 2
    )


def test_profile_shuffles_wide_rows_only_if_potential_duplicates(spark, target):
    ids_df = spark.range(20_000).selectExpr("id % 19900 AS id")
    wide_df = write_table(
        ids_df.selectExpr("id", "sha2(string(id), 512) AS text"), target, "wide"
    )
    with rows_moved(spark) as metrics:
        assert (
            collect_rows(profile.profile_table(wide_df), "row_count", "duplicate_rows")
            == [(20_000, 100)] * 2
        )
    assert metrics["shuffled_bytes"] < 20 * 20_000
    assert (
        get_physical_plan(
            profile.profile_table(write_table(ids_df, target, "narrow"))
        ).count("ReadSchema")
        == 1
    )
