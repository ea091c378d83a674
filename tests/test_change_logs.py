"""Tests for the change-log operators and payment models, with hand-computed expected results."""

from __future__ import annotations

import logging
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace.functions.times import DAY_MS
from millrace.models import payments
from millrace.operators import changelog
from millrace.operators.changelog import erase_fields
from millrace.plans import change_logs, log_audits, payments as payment_jobs
from millrace.quality.data_tests import DataTestsFailed
from millrace.session import session_settings
from millrace.sources import storage
from millrace.sources.storage import read_table, write_table
from millrace.sources.tables import PAYMENT_CHANGES, USER_CHANGES
from tests.support import change, payment, rows_moved, collect_rows, user

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def long_log(monkeypatch) -> list[tuple]:
    """Return two days of on-time records, four per offset block, sized to fill 40 tasks."""
    monkeypatch.setattr(changelog, "TASK_RECORDS", 100)
    step = 1 << (changelog.OFFSET_BLOCK_BITS - 2)
    return [
        change(n * step, "c", payment(f"p{n}", "ann", 1), sent=n // 2000 * DAY_MS)
        for n in range(4000)
    ]


@pytest.fixture
def split_sizes(monkeypatch) -> list[str | None]:
    """Record the configured input split size each time partitions are written."""
    sizes = []

    def spy_replace_subfolders(spark, path, write, original=storage.replace_subfolders):
        sizes.append(spark.conf.get(SPLIT_SETTING, None))
        original(spark, path, write)

    monkeypatch.setattr(storage, "replace_subfolders", spy_replace_subfolders)
    return sizes


def max_rows_per_task(table_path: Path) -> int:
    """Return the maximum row count written by any task, using the task number in each file name."""
    rows_by_task = Counter()
    for file in table_path.glob("day=*/*.parquet"):
        rows_by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    return max(rows_by_task.values())


def test_latest_payments_ranks_records_and_breaks_ties_by_offset(frame):
    records = [
        change(offset, "c", payment(f"p{offset}", "ann", offset), sent=7)
        for offset in range(1, 6)
    ]
    records += [
        records[-1],
        change(6, "d", payment("p1", "ann", 1)),
        change(7, "c", payment("p7", "bob", 70)),
    ]
    latest_df = payments.latest_payments(frame(records, PAYMENT_CHANGES.schema))
    assert collect_rows(latest_df, payments.PAYER_ID_COLUMN, "rn", "record_offset") == [
        ("ann", 1, 5),
        ("ann", 2, 5),
        ("ann", 3, 4),
        ("bob", 1, 7),
        (None, 1, 6),
    ]


def test_user_update_fans_out_join_but_not_current_payments(frame):
    users_df = frame(
        [change(1, "c", user("ann", "Ann")), change(3, "u", user("ann", "Anna"))],
        USER_CHANGES.schema,
    )
    payment_records = [
        change(2, "c", payment("p", "ann", 5)),
        change(4, "c", payment("q", "eve", 6)),
    ]
    log_df = frame(payment_records, PAYMENT_CHANGES.schema)
    assert collect_rows(
        payments.user_payments(users_df, payments.latest_payments(log_df))
    ) == [("Ann", 5), ("Anna", 5)]
    assert collect_rows(payments.get_latest_live_payments(users_df, log_df)) == [
        ("ann", "Anna", 1, "p", 5)
    ]
    assert collect_rows(
        payments.join_payer_as_of(users_df, log_df), "payment_id", "name"
    ) == [("p", "Ann"), ("q", None)]
    assert collect_rows(payments.summarize_orphan_payments(users_df, log_df)) == [
        ("eve", "unknown", 1, 6)
    ]


def test_versions_skip_noop_updates_and_resume_after_delete(frame):
    events = [
        ("c", "Ann"),
        ("u", "Ann"),
        ("u", None),
        ("u", None),
        ("d", None),
        ("d", None),
        ("c", None),
    ]
    log_df = frame(
        [change(lsn, op, user("a", name)) for lsn, (op, name) in enumerate(events)],
        USER_CHANGES.schema,
    )
    versions_df = changelog.build_row_versions(changelog.extract_row_changes(log_df))
    assert collect_rows(versions_df, "version", "name", "from_lsn", "to_lsn") == [
        (1, "Ann", 0, 2),
        (2, None, 2, 4),
        (3, None, 6, None),
    ]


@pytest.mark.parametrize("block_bits", [0, 2, 16])
def test_offset_audit_is_independent_of_block_size(frame, block_bits):
    offset_timestamps = [(3, 10), (4, 9), (4, 9), (5, 9), (8, 5), (20, 30)]
    schema = "log string, record_partition int, record_offset bigint, record_timestamp bigint"
    audit_df = changelog.audit_offsets(
        frame([("log", 0, *row) for row in offset_timestamps], schema),
        "log",
        block_bits,
    )
    assert collect_rows(audit_df) == [("log", 0, 6, 1, 3, 20, 2, 13, 11, 2)]


def test_build_exports_both_models_and_overwrites_on_rerun(
    spark, tiny_dir, tmp_path, caplog
):
    initial_rows = collect_rows(
        payment_jobs.user_latest_payments(spark, tiny_dir, str(tmp_path))
    )
    caplog.clear()
    with caplog.at_level(logging.INFO, "millrace"):
        assert (
            collect_rows(
                payment_jobs.user_latest_payments(spark, tiny_dir, str(tmp_path))
            )
            == initial_rows
        )
    assert sum("not_null" in message for message in caplog.messages) == 4
    for name in ("latest_payments_per_user", "user_latest_payments"):
        part_file = next((tmp_path / f"{name}.parquet").glob("*.parquet"))
        assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"
    exported_df = read_table(spark, str(tmp_path), "latest_payments_per_user")
    assert exported_df.columns == [*PAYMENT_CHANGES.read(spark, tiny_dir).columns, "rn"]


def test_strict_mode_raises_on_data_test_failure(spark, tiny_dir):
    with pytest.raises(DataTestsFailed, match="after.user_id"):
        payment_jobs.payment_model_tests(spark, tiny_dir, strict=True)


def test_flattening_accepts_exports_and_unwrapped_envelopes(spark, tiny_dir, tmp_path):
    output_dir = str(tmp_path)
    payment_jobs.latest_payments_per_user(
        spark, tiny_dir, output_dir, log_name="payment_c*"
    )
    write_table(
        read_table(spark, output_dir, "latest_payments_per_user").select(
            "record_value.*"
        ),
        output_dir,
        "bare",
    )
    flat_df = change_logs.flat_payment_changes(
        spark, output_dir, "latest_payments_per_user"
    )
    assert len(flat_df.columns) == 23
    assert collect_rows(flat_df) == collect_rows(
        change_logs.flat_payment_changes(spark, output_dir, "bare")
    )


def test_compaction_is_idempotent(spark, tiny_dir, tmp_path):
    output_dir = str(tmp_path)
    initial_rows = collect_rows(
        change_logs.landing_compaction(spark, tiny_dir, output_dir)
    )
    assert (
        collect_rows(change_logs.landing_compaction(spark, tiny_dir, output_dir))
        == initial_rows
    )
    assert len(
        list((tmp_path / "payment_changes_by_day.parquet").glob("day=*/*.parquet"))
    ) == len(initial_rows)
    recompacted_rows = collect_rows(
        change_logs.landing_compaction(
            spark, output_dir, output_dir, table="payment_changes_by_day"
        )
    )
    assert recompacted_rows == [
        (day, row_count, row_count, amount)
        for day, _, row_count, amount in initial_rows
    ]


def test_compaction_bounds_rows_per_task(spark, deliver, source, target, long_log):
    deliver(PAYMENT_CHANGES, *long_log)
    deliver(PAYMENT_CHANGES, *long_log[::10])
    summary_df = change_logs.landing_compaction(spark, source, target)
    assert (
        collect_rows(summary_df, "input_rows", "output_rows", "total_amount")
        == [(2200, 2000, 2000)] * 2
    )
    assert (
        max_rows_per_task(Path(target, "payment_changes_by_day.parquet"))
        < 2 * changelog.TASK_RECORDS
    )


def test_compaction_uses_small_input_splits_unless_overridden(
    spark, deliver, source, target, split_sizes
):
    deliver(PAYMENT_CHANGES, change(1, "c", payment("p", "ann", 1)))
    change_logs.landing_compaction(spark, source, target)
    assert spark.conf.get(SPLIT_SETTING, None) is None
    with session_settings(spark, {SPLIT_SETTING: "1g"}):
        change_logs.landing_compaction(spark, source, target)
    assert split_sizes == [str(16 << 20), "1g"]


@pytest.mark.parametrize("task_records", [1, 100])
def test_deduplication_removes_only_exact_duplicates(frame, monkeypatch, task_records):
    monkeypatch.setattr(changelog, "TASK_RECORDS", task_records)
    records = [
        (0, 0, 1, "a"),
        (0, 0, 1, "b"),
        (0, 0, 1, None),
        (0, 1, 1, "a"),
        (1, 0, 1, "a"),
        (None,) * 4,
    ]
    log_df = frame(
        records * 3,
        "record_offset bigint, record_partition int, day int, `sent.note` string",
    )
    assert collect_rows(changelog.deduplicate_records(log_df, "day")) == records
    assert (
        collect_rows(changelog.deduplicate_records(log_df.where("false"), "day")) == []
    )


def test_held_day_is_published_once_sla_is_met(spark, tiny_dir, tmp_path):
    def run_publish(**sla_options):
        return log_audits.sla_gated_publish(
            spark, tiny_dir, str(tmp_path), **sla_options
        ).collect()

    assert {
        (day.status, day.warehouse_rows) for day in run_publish(max_lag_ms=-(10**12))
    } == {("held", 0)}
    for _ in range(2):
        assert all(
            day.status == "published" and day.warehouse_rows == day.records
            for day in run_publish(min_percent=0)
        )


def test_publishing_bounds_rows_per_task(
    spark, deliver, source, target, long_log, split_sizes
):
    late_record = (
        1,
        0,
        3 * DAY_MS,
        *change(1, "c", payment("late", "ann", 1), sent=2 * DAY_MS)[3:],
    )
    deliver(PAYMENT_CHANGES, *long_log)
    deliver(PAYMENT_CHANGES, *long_log[::10], late_record)
    summary_df = log_audits.sla_gated_publish(spark, source, target)
    assert collect_rows(summary_df, "status", "records", "warehouse_rows") == [
        ("held", 1, 0),
        *[("published", 2000, 2000)] * 2,
    ]
    assert (
        max_rows_per_task(Path(target, "published_payments.parquet"))
        < 2 * changelog.TASK_RECORDS
    )
    assert split_sizes == [str(16 << 20)]


def test_published_day_is_withdrawn_after_sla_breach(spark, frame, tmp_path):
    on_time_record = change(1, "c", payment("p", "ann", 1))
    late_record = (2, 0, 10**6, *on_time_record[3:])
    for records, expected in (
        ([on_time_record], ("published", 1, 1)),
        ([on_time_record, late_record], ("held", 2, 0)),
    ):
        write_table(
            frame(records, PAYMENT_CHANGES.schema), str(tmp_path), PAYMENT_CHANGES.name
        )
        summary_df = log_audits.sla_gated_publish(
            spark, str(tmp_path), f"{tmp_path}/warehouse"
        )
        assert collect_rows(summary_df, "status", "records", "warehouse_rows") == [
            expected
        ]
    assert spark.read.parquet(f"{tmp_path}/warehouse/withdrawn_payments").count() == 1


def test_erasure_shuffles_only_candidate_matches_when_ids_exceed_broadcast_limit(
    spark, data_dir
):
    log_df = PAYMENT_CHANGES.read(spark, data_dir)
    payer_ids = collect_rows(
        log_df.select("record_value.before.user_id").dropna().distinct()
    )
    ids_df = spark.createDataFrame(payer_ids[:5], "id string")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), rows_moved(spark) as metrics:
        result_rows = erase_fields(
            log_df, ids_df, "user_id", ["user_id"], max_rows=0
        ).collect()
    assert Counter(result_rows) == Counter(
        erase_fields(log_df, ids_df, "user_id", ["user_id"]).collect()
    )
    assert (
        0
        < metrics["shuffled"]
        < 3 * sum(row.erased for row in result_rows) + 100
        < len(result_rows)
    )
