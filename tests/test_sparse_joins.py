"""Tests that join prefiltering keeps every match and drops most non-matching rows before the shuffle."""

from __future__ import annotations

import pytest

from millrace.operators import joins
from millrace.session import session_settings
from tests.support import get_physical_plan, collect_rows


def test_prefilter_at_capacity_keeps_all_matches_and_drops_over_half_of_non_matches(
    spark, monkeypatch
):
    keys_per_word = joins.MAX_SCREENED_KEYS // joins.SCREEN_WORDS
    monkeypatch.setattr(joins, "SCREEN_WORDS", 256)
    count = 256 * keys_per_word
    candidates, unmatched = joins.screen(
        spark.range(count + 10_000), spark.range(count).selectExpr("int(id) AS id")
    )
    assert candidates.where(candidates.id < count).count() == count
    assert 5000 < unmatched.count() == count + 10_000 - candidates.count()


@pytest.mark.parametrize("how", joins.SPARSE_JOIN_TYPES)
@pytest.mark.parametrize(("max_keys", "max_screened"), [(100, 100), (0, 100), (0, 0)])
def test_every_join_strategy_matches_regular_join(
    frame, monkeypatch, split_hot_keys, how, max_keys, max_screened
):
    monkeypatch.setattr(joins, "SCREEN_WORDS", 1)
    monkeypatch.setattr(joins, "MAX_SCREENED_KEYS", max_screened)
    left_df = frame(
        list(enumerate([*range(90), None, None, *[3] * 40])), "number int, key bigint"
    )
    right_df = frame(
        [(key, "found") for key in (*range(0, 99, 3), 3, None)],
        "key bigint, note string",
    )
    actual = joins.sparse_join(left_df, right_df, ["key"], how, max_keys)
    expected = left_df.join(right_df, "key", how)
    assert (actual.dtypes, collect_rows(actual)) == (
        expected.dtypes,
        collect_rows(expected),
    )


@pytest.mark.parametrize("how", joins.SPARSE_JOIN_TYPES)
def test_optimizer_keeps_prefilter_before_sort_merge_join(spark, how):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            joins.sparse_join(spark.range(100), spark.range(5), ["id"], how, max_keys=0)
        )
    assert plan.index(") BroadcastHashJoin") < plan.index(") SortMergeJoin")
