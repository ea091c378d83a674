"""Tests that approximate jobs stay within their error bounds."""

from __future__ import annotations

import statistics
from bisect import bisect_left, bisect_right

import pytest
from millrace.plans import (
    log_audits,
    log_audits_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
)
from tests.support import connect_duckdb, collect_rows


@pytest.fixture(params=["large_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def close_enough(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def is_within_rank_error(
    sorted_values: list, estimate: float, quantile: float, error: float
) -> bool:
    """Return whether ``estimate`` occurs in ``sorted_values`` within the allowed rank error of ``quantile``."""
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_distinct_payers(spark, folder):
    exact = sorted(
        connect_duckdb(folder).sql(log_audits_sql.EXACT_ACTIVE_PAYERS).fetchall()
    )
    for actual, expected in zip(
        collect_rows(log_audits.active_payers(spark, folder)), exact, strict=True
    ):
        assert actual[:2] == expected[:2]
        assert all(map(close_enough, actual[2:], expected[2:]))


def test_distinct_cells(spark, folder):
    exact = sorted(
        connect_duckdb(folder).sql(quality_sql.EXACT_DISTINCT_CELLS).fetchall()
    )
    for actual, expected in zip(
        collect_rows(quality.check_approx_unique(spark, folder)), exact, strict=True
    ):
        _, non_null_count, estimate, status = actual
        assert (
            actual[:2] == expected[:2]
            and close_enough(estimate, expected[2])
            and estimate <= non_null_count
        )
        assert status == (
            "skipped"
            if not non_null_count
            else "pass" if estimate * 10 >= non_null_count * 9 else "fail"
        )


def test_lag_percentiles(spark, folder):
    exact = sorted(connect_duckdb(folder).sql(log_audits_sql.SORTED_LAGS).fetchall())
    for actual, (table, day, lags) in zip(
        collect_rows(log_audits.capture_lag_quantiles(spark, folder)),
        exact,
        strict=True,
    ):
        assert (*actual[:3], actual[6]) == (table, day, len(lags), lags[-1])
        assert all(
            is_within_rank_error(lags, *pair, error=0.002)
            for pair in zip(actual[3:6], (0.5, 0.95, 0.99), strict=True)
        )


def test_approximate_quartiles(spark, folder):
    exact = dict(
        connect_duckdb(folder).sql(profiles_sql.SORTED_FINITE_VALUES).fetchall()
    )
    summaries = profiles.describe_approx(spark, folder).collect()
    assert {row.column_name for row in summaries} == set(exact)
    for row in summaries:
        values = exact[row.column_name]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert (row.mean, row.std) == pytest.approx(
            (statistics.fmean(values), statistics.stdev(values))
        )
        assert all(
            is_within_rank_error(
                values, row[f"p{percentile}"], percentile / 100, error=0.01
            )
            for percentile in (25, 50, 75)
        )


def test_heavy_hitter_payers(spark, folder):
    exact = dict(
        connect_duckdb(folder).sql(log_audits_sql.RECORDS_PER_PAYER).fetchall()
    )
    total = sum(exact.values())
    heavy_hitters = collect_rows(log_audits.heavy_payers(spark, folder))
    assert {user for user, count in exact.items() if count >= 0.01 * total} <= {
        row[0] for row in heavy_hitters
    }
    for user, estimate, record_count in heavy_hitters:
        assert (
            record_count == total
            and exact[user] >= 0.005 * total
            and abs(estimate - exact[user]) <= 0.005 * total
        )
