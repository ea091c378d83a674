"""Tests for commit atomicity and reader isolation with failed, interrupted and concurrent writers."""

from __future__ import annotations

import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest
from millrace.plans import sheets
from millrace.session import run_concurrently
from millrace.sources import daily_table, files
from millrace.sources.catalog import PUBLISHED_MATERIALIZATIONS, Warehouse
from millrace.sources.commit_log import CommitLog
from millrace.sources.daily_table import DailyTable
from millrace.sources.replacement import list_superseded_builds
from millrace.sources.serial_table import SerialTable
from millrace.sources.storage import read_table, replace_partitions, write_table
from tests.support import collect_rows, stopping

CONCURRENT_WRITER_SCRIPT = """
import sys
from millrace.session import build_session
from millrace.sources.serial_table import SerialTable

spark = build_session("local[1]")
SerialTable(spark, sys.argv[1]).append(spark.range(1, 4).selectExpr("id", "'other' AS writer"), "other")
"""


@pytest.fixture(params=["disk", "object store"])
def any_store(request, monkeypatch):
    """Run a test on local disk and on a simulated object store that does not support renames."""
    if request.param == "object store":
        monkeypatch.setattr(files, "_RENAMING_SCHEMES", ())
        monkeypatch.delattr(files, "move")


def test_exactly_one_concurrent_writer_claims_each_commit_number(spark, target):
    log = CommitLog(spark, target)
    barrier = Barrier(8)

    def claim_all(writer):
        claims = []
        for commit_number in range(1, 21):
            barrier.wait()
            claims += [(commit_number, writer)] * log.claim(
                commit_number, {"writer": writer}
            )
        return claims

    all_claims = sorted(sum(run_concurrently(spark, claim_all, range(8)), []))
    assert all_claims == [
        (commit_number, record["writer"])
        for commit_number, record in enumerate(log.records(), start=1)
    ]
    assert log.last()[0] == 20


def test_load_gets_next_id_range_when_another_process_commits_first(spark, target):
    table = SerialTable(spark, target)
    with table.loading(spark.range(1, 3).selectExpr("id", "'this' AS writer"), "this"):
        subprocess.run(
            [sys.executable, "-c", CONCURRENT_WRITER_SCRIPT, target],
            check=True,
            cwd=Path(__file__).parents[1],
        )
        assert table.read().count() == 3
    assert collect_rows(table.read()) == list(
        enumerate(["other"] * 3 + ["this"] * 2, start=1)
    )
    assert table.parts() == {"other": range(1, 4), "this": range(4, 6)}


def test_named_sheet_load_is_idempotent(spark, odd_dir, target):
    line_numbers = collect_rows(read_table(spark, odd_dir, "member_sheet"), "line_no")
    for load_name in ("monday", "monday", "tuesday"):
        sheets.serial_load(spark, odd_dir, target, load_name)
    expected = [
        (row_id, line_no) for row_id, (line_no,) in enumerate(line_numbers * 2, start=1)
    ]
    assert (
        collect_rows(read_table(spark, target, "member*"), "id", "line_no") == expected
    )


@pytest.mark.parametrize("kind", PUBLISHED_MATERIALIZATIONS)
def test_readers_see_consistent_snapshot_across_rebuilds_and_failures(spark, kind):
    warehouse = Warehouse.at(spark, None, "published")

    def publish_build(build_id):
        return warehouse.store(
            spark.range(0, 40, numPartitions=4).selectExpr(f"{build_id} AS build"),
            "rows",
            kind,
        )

    first_build_df, snapshots = publish_build(0), []
    with stopping(CommitLog, "claim"), pytest.raises(OSError):
        publish_build(99)
    with ThreadPoolExecutor(1) as pool:
        *_, last_future = [
            pool.submit(publish_build, build_id) for build_id in (1, 2, 3)
        ]
        while not last_future.done():
            snapshots.append(collect_rows(warehouse.read("rows", kind)))
    assert snapshots and all(
        rows in ([(build_id,)] * 40 for build_id in range(4)) for rows in snapshots
    )
    assert (
        collect_rows(first_build_df),
        collect_rows(warehouse.read("rows", kind)),
    ) == ([(0,)] * 40, [(3,)] * 40)


def test_table_stays_versioned_once_converted_and_retains_superseded_builds(
    spark, tmp_path
):
    for row_count, versioned in ((1, False), (2, True), (3, False)):
        write_table(spark.range(row_count), str(tmp_path), "rows", versioned=versioned)
        assert read_table(spark, str(tmp_path), "rows").count() == row_count
    assert not list(tmp_path.glob("rows.parquet/part-*"))
    assert [
        spark.read.parquet(path).count()
        for path in list_superseded_builds(spark, f"{tmp_path}/rows.parquet")
    ] == [2]


def test_replace_partitions_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "letter.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        replace_partitions(
            spark.range(2).selectExpr("id", "1 AS n"), str(tmp_path), "id"
        )


def test_replace_days_overwrites_and_drops_partitions_and_expires_only_own_files(
    spark, tmp_path, monkeypatch
):
    def make_daily_df(version, *epoch_days):
        return (
            spark.range(3)
            .where(f"id IN {epoch_days}")
            .selectExpr("date_from_unix_date(int(id)) day", f"{version} v")
        )

    monkeypatch.setattr(daily_table, "GRACE_COMMITS", 1)
    DailyTable(spark, str(tmp_path)).replace_days(make_daily_df(0, 0, 1, 2), {0, 1, 2})
    table = DailyTable(spark, str(tmp_path))
    for version in range(1, 5):
        table.replace_days(make_daily_df(version, 0, 1), {1, 2}, {"version": version})
    assert collect_rows(table.read(), "v") == [(0,), (4,)] and table.progress() == {
        "version": 4
    }
    assert len(list(tmp_path.rglob("part-*"))) == 3 + 2
