"""Test the generic operators against brute-force references, with and without hot key splitting."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.operators import serial, skew
from millrace.operators.components import cluster_by_shared_value, find_component_roots
from millrace.operators.joins import (
    as_of_join,
    lookup_join,
    filter_by_keys,
    summary_join,
)
from millrace.operators.quantiles import (
    compute_cumulative_counts,
    mean,
    quantile,
    sample_stddev,
)
from millrace.operators.ranking import get_first_rows
from millrace.operators.sequences import (
    SlicedWindow,
    lead_value,
    group_total,
    forward_fill,
    previous,
    running_sum,
)
from millrace.session import session_settings
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture(params=["whole", "split"])
def either_way(request):
    if request.param == "split":
        request.getfixturevalue("split_hot_keys")


def generate_skewed_rows(seed: int, size: int = 150) -> list[tuple]:
    """Generate (key, unique position, value) rows skewed toward one hot key and the null key."""
    rng = random.Random(seed)
    keys = ["hot"] * 10 + [None] * 5 + [f"cold {i}" for i in range(15)]
    return [
        (rng.choice(keys), position, rng.choice([None, None, 1, -4, 9]))
        for position in rng.sample(range(999), size)
    ]


def test_window_functions_match_python_reference(frame, either_way):
    rows = generate_skewed_rows(1)
    df = frame(rows, "key string, place int, value int").repartition(4)
    result_df = SlicedWindow(df, ["key"], ["place"]).annotate(
        df,
        before=previous("value"),
        after=lead_value("value"),
        so_far=running_sum("value"),
        in_all=group_total("value"),
        known=forward_fill("value"),
    )

    def sum_or_none(values):
        return sum(filter(None, values)) if any(values) else None

    expected = []
    for key, position, value in rows:
        group = sorted(row[1:] for row in rows if row[0] == key)
        values, index = [item for _, item in group], group.index((position, value))
        padded, prefix = [None, *values, None], values[: index + 1]
        last_non_null = next(
            (item for item in reversed(prefix) if item is not None), None
        )
        expected.append(
            (
                key,
                position,
                value,
                padded[index],
                padded[index + 2],
                sum_or_none(prefix),
                sum_or_none(values),
                last_non_null,
            )
        )
    assert_same_rows(result_df.collect(), expected)


def test_trailing_window_spans_multiple_slices(frame, either_way):
    rows = [(key, position) for key, position, _ in generate_skewed_rows(2)]
    df = frame(rows, "key string, place int")
    result_df = SlicedWindow(df, ["key"], ["place"]).trailing(df, "place", 7, "earlier")
    expected = [
        (key, position, sorted(p for k, p in rows if k == key and p < position)[-7:])
        for key, position in rows
    ]
    assert_same_rows(result_df.collect(), expected)


def test_slice_boundaries_from_another_dataframe_do_not_change_results(
    frame, split_hot_keys
):
    sample_df = frame(
        [("a", position) for position in range(0, 300, 2)], "key string, place int"
    )
    df = frame(
        [("a", 1), ("a", None), ("a", 250), ("a", 999), ("b", 5)],
        "key string, place int",
    )
    result_df = SlicedWindow(sample_df, ["key"], ["place"]).annotate(
        df, number=running_sum(F.lit(1))
    )
    assert_same_rows(
        result_df.collect(),
        [("a", None, 1), ("a", 1, 2), ("a", 250, 3), ("a", 999, 4), ("b", 5, 1)],
    )


def test_hot_key_is_split_into_balanced_slices(spark):
    df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "id * id AS place"
    )
    with session_settings(spark, {skew.SLICE_ROWS_SETTING: "10000"}):
        hot_groups = skew.find_hot_groups(df, ["key"], ["place"])
    slice_sizes = [
        row[1]
        for row in hot_groups.with_slice(hot_groups.only(df), ["place"])
        .groupBy("_slice")
        .count()
        .collect()
    ]
    assert sum(slice_sizes) == 200_000 and max(slice_sizes) < 30_000
    assert hot_groups.share == pytest.approx(1 / 3, abs=0.08)


def test_slice_boundary_count_is_capped(spark, split_hot_keys, monkeypatch):
    monkeypatch.setattr(skew, "MAX_CUTS", 10)
    df = spark.range(5000).selectExpr("'all' AS key", "id AS place")
    assert skew.find_hot_groups(df, ["key"], ["place"]).most_cuts == 10
    numbered_df = SlicedWindow(df, ["key"], ["place"]).annotate(
        df, number=running_sum(F.lit(1))
    )
    assert numbered_df.where("number = place + 1").count() == 5000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, split_hot_keys, how):
    df = frame(
        generate_skewed_rows(3) + [("hot", 0, 0)] * 30,
        "key string, place int, value int",
    ).repartition(5)
    lookup_df = frame(
        [("hot", 1), ("hot", 2), (None, 3), ("cold 1", 4), ("unused", 5)],
        "key string, extra int",
    )
    salted_df = lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_rows(salted_df) == collect_rows(df.join(lookup_df, "key", how))


def test_salted_join_rejects_full_outer_to_avoid_duplicates(frame):
    df = frame([(1,)], "key int")
    with pytest.raises(ValueError):
        lookup_join(df, df, ["key"], "full")


@pytest.mark.parametrize(("max_rows", "broadcast"), [(10, True), (9, False)])
def test_summary_join_broadcasts_only_within_row_limit(spark, max_rows, broadcast):
    df = spark.range(100).selectExpr("id % 10 AS key", "id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = summary_join(
            df, df.groupBy("key").max("id"), ["key"], max_rows=max_rows
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
        assert collect_rows(joined_df) == sorted(
            (i % 10, i, 90 + i % 10) for i in range(100)
        )


@pytest.mark.parametrize(("max_keys", "broadcast"), [(3, True), (2, False)])
def test_filter_by_keys_broadcasts_keys_only_within_limit(
    spark, frame, max_keys, broadcast
):
    with session_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", skew.MIN_BYTES_SETTING: "0"},
    ):
        filtered_df = filter_by_keys(
            spark.range(100), frame([(7,), (7,), (None,)], "id bigint"), max_keys
        )
        plan = get_physical_plan(filtered_df)
        # Above the limit, the keys are shuffled and only their fixed-size bitmap prefilter is broadcast.
        assert plan.count(") BroadcastExchange") == 1
        assert ("SortMergeJoin" in plan) == ("bit_or" in plan) == (not broadcast)
        assert collect_rows(filtered_df) == [(7,)]


def test_as_of_join_selects_latest_version_at_or_before_event(frame, either_way):
    events = [
        (key, position // 20, position) for key, position, _ in generate_skewed_rows(4)
    ] + [("hot", None, -1)]
    versions = {
        (key, position // 20): value
        for key, position, value in generate_skewed_rows(5, size=25)
    }
    joined_df = as_of_join(
        frame(events, "key string, at int, event int"),
        frame(
            [
                (key, valid_from, value, valid_from)
                for (key, valid_from), value in versions.items()
            ],
            "key string, at int, value int, since int",
        ),
        ["key"],
        "at",
    )
    expected = []
    for key, event_time, event_id in events:
        candidates = [
            valid_from
            for k, valid_from in versions
            if key and k == key and event_time is not None and valid_from <= event_time
        ]
        valid_from = max(candidates, default=None)
        expected.append(
            (key, event_time, event_id, versions.get((key, valid_from)), valid_from)
        )
    assert_same_rows(joined_df.collect(), expected)


@pytest.mark.parametrize("max_blocks", [1000, 5])
def test_serial_ids_follow_position_order_and_continue_from_last_id(
    frame, split_hot_keys, monkeypatch, max_blocks
):
    monkeypatch.setattr(serial, "MAX_BROADCAST_BLOCKS", max_blocks)
    positions = random.Random(6).sample(range(-300, 300), 120) + [2**62]
    df = frame(
        [(position, "same") for position in positions], "position bigint, text string"
    ).repartition(7)
    numbered_df = serial.with_serial_id(df, "position", last_id=2**31, block_bits=4)
    assert collect_rows(numbered_df) == [
        (2**31 + n, position, "same")
        for n, position in enumerate(sorted(positions), start=1)
    ]


def test_quantiles_and_moments_match_numpy(frame, either_way):
    rows = [
        (key, float(position % 97) if value else None)
        for key, position, value in generate_skewed_rows(7, size=600)
    ]
    probabilities = [0, 0.1, 0.25, 0.5, 1]
    counts_df = compute_cumulative_counts(
        frame(rows, "key string, value double"), ["key"], probabilities
    )
    result_df = counts_df.groupBy("key").agg(
        mean(), sample_stddev(), *map(quantile, probabilities)
    )
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    expected = [
        (key, np.mean(x), np.std(x, ddof=1), *np.quantile(x, probabilities))
        for key, x in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_median_shuffles_only_nearby_values(spark):
    df = spark.range(1_000_000).selectExpr("id % 2 AS key", "double(id) AS value")
    counts_df = compute_cumulative_counts(df, ["key"], [0.5])
    assert collect_rows(counts_df.groupBy("key").agg(quantile(0.5))) == [
        (0, 499_999),
        (1, 500_000),
    ]
    assert counts_df.count() < 200_000


def test_oversized_slices_near_median_are_split_again(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_CUTS", 20)
    df = spark.range(400_000).selectExpr("'all' AS key", "double(id) AS value")
    settings = {skew.SLICE_ROWS_SETTING: "500", skew.MIN_BYTES_SETTING: "0"}
    with session_settings(
        spark, {**settings, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        counts_df = compute_cumulative_counts(df, ["key"], [0.5])
        partition_sizes = [
            size
            for _, size in collect_rows(
                counts_df.groupBy(F.spark_partition_id()).count()
            )
        ]
        assert collect_rows(counts_df.agg(quantile(0.5))) == [(199_999.5,)]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_get_first_rows_sorts_nulls_last_and_keeps_duplicates(frame):
    df = frame(
        [(None, "a"), (2, None), (2, "b"), (2, "b")], "id int, `odd.name` string"
    )
    assert collect_rows(get_first_rows(df, 3)) == [
        (1, 2, "b"),
        (2, 2, "b"),
        (3, 2, None),
    ]


def test_long_random_chain_forms_one_connected_component(frame):
    nodes = random.Random(8).sample(range(150), 150)
    edges_df = frame(
        [*zip(nodes, nodes[1:], strict=False), (500, 500), (600, 601)],
        "child int, parent int",
    )
    assert collect_rows(find_component_roots(edges_df)) == [
        (node, 0) for node in range(1, 150)
    ] + [(601, 600)]


def test_clusters_match_union_find_reference(frame, either_way):
    rng = random.Random(9)
    links = [
        (node, rng.choice([0] * 10 + list(range(70))))
        for node in rng.choices(range(60), k=70)
    ]
    roots = {node: node for node in range(60)}
    for left, value in links:
        for right in (node for node, link_value in links if link_value == value):
            merged_roots = (roots[left], roots[right])
            roots = {
                node: min(merged_roots) if root in merged_roots else root
                for node, root in roots.items()
            }
    cluster_sizes = Counter(roots.values())
    clusters_df = cluster_by_shared_value(
        frame([(n,) for n in roots], "id int"), frame(links, "id int, value int")
    )
    assert collect_rows(clusters_df) == [
        (node, root, cluster_sizes[root]) for node, root in roots.items()
    ]
