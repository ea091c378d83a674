"""Tests that readers and writers preserve data and that failed writes leave no partial output."""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from millrace.plans import streams
from millrace.session import new_checkpoint_dir
from millrace.sources import broker, files, merge_table
from millrace.sources.append_table import AppendError, AppendTable
from millrace.sources.batches import publish
from millrace.sources.exchange import Dataset, copy_table
from millrace.sources.merge_table import MergeTable
from millrace.sources.storage import write_table
from millrace.sources.tables import PAYMENT_ROW, PAYMENT_TOPIC, Table
from millrace.streaming.live_table import LiveTable
from millrace.streaming.runner import stream_table
from tests.support import assert_same_rows, failing_rows, collect_rows


@contextmanager
def stopping_halfway_through_renames():
    """Simulate an object store's non-atomic directory rename, failing after the first file is moved."""

    class FailingFileSystem:
        def __init__(self, fs):
            self.system = fs

        def __getattr__(self, name):
            return getattr(self.system, name)

        def rename(self, source, target):
            first_file = self.system.globStatus(source.suffix("/part-*"))[0].getPath()
            self.system.mkdirs(target)
            self.system.rename(first_file, target)
            raise OSError("stopped")

    def fake_locate(spark, path, original_locate=files.locate):
        fs, hadoop_path = original_locate(spark, path)
        return FailingFileSystem(fs), hadoop_path

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "locate", fake_locate)
        yield


def test_checkpoint_dirs_use_shared_root_required_on_cluster():
    def make_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_checkpoint_dir(session, "job").startswith("hdfs:///shared/millrace/job-")
    assert new_checkpoint_dir(session, "job") != new_checkpoint_dir(session, "job")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_checkpoint_dir(make_session("yarn", {}), "job")


def test_published_batch_cannot_be_overwritten(spark, tmp_path):
    path = publish(spark.range(2), str(tmp_path), "first")
    with pytest.raises(FileExistsError):
        publish(spark.range(5), str(tmp_path), "first")
    assert spark.read.parquet(path).count() == 2
    assert [child.name for child in tmp_path.iterdir()] == ["first"]


def test_write_table_overwrites_only_previous_output(spark, tmp_path):
    for table_name, name in (
        ("foreign", "notes.txt"),
        ("interrupted", "part-00000.parquet"),
    ):
        (tmp_path / f"{table_name}.parquet").mkdir()
        (tmp_path / f"{table_name}.parquet" / name).touch()
    (tmp_path / "single.parquet").touch()
    assert write_table(spark.range(3), str(tmp_path), "interrupted").count() == 3
    for name in ("foreign", "single"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(3), str(tmp_path), name)


def test_appends_are_atomic(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path), "notes", {"id": "bigint", "note": None})
    df = frame([(1, 5), (1, 5), (None, None)], "id int, note int")
    table.append(df)
    invalid_appends = [
        (table, df.limit(0)),
        (table, failing_rows(spark)),
        (table, df.drop("note")),
        (AppendTable(spark, str(tmp_path), "notes", {"id": "int", "note": None}), df),
        (AppendTable(spark, str(tmp_path), "", {"id": "int"}), df),
        (AppendTable(spark, str(tmp_path), "notes", {}), df),
    ]
    for target, batch_df in invalid_appends:
        with pytest.raises(AppendError):
            target.append(batch_df)
    assert collect_rows(table.read()) == [(1, "5"), (1, "5"), (None, None)]


def test_partially_moved_micro_batch_is_committed_exactly_once_on_retry(
    spark, tmp_path
):
    df = spark.range(0, 8, numPartitions=4)
    table = LiveTable.appending(df, str(tmp_path))
    for _ in range(2):
        with stopping_halfway_through_renames(), pytest.raises(OSError):
            table.apply(df, 0)
        assert not table.has(0) and table.read().isEmpty()
    table.apply(df, 0)
    assert table.has(0) and collect_rows(table.read()) == collect_rows(df)
    with pytest.raises(FileExistsError):
        table.apply(df, 0)


def test_merge_table_compaction_preserves_rows(spark, frame, tmp_path):
    def make_batch(batch_id):
        return frame(
            [("all", 2**batch_id), (f"own {batch_id}", 1)], "key string, total bigint"
        )

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    table = MergeTable(spark, str(tmp_path), make_batch(0).schema, sum_by_key, fan_in=2)
    for batch_id in (0, 1, 1, 2, 3, 0, 5, 6):
        table.merge(make_batch(batch_id), batch_id)
    assert (
        collect_rows(table.read())[0] == ("all", 0b1101111)
        and table.read().count() == 7
    )
    assert collect_rows(table.lookup(make_batch(9).select("key"), before=3)) == [
        ("all", 0b111)
    ]
    active_parts = {path.rsplit("/", 2)[1] for path in table.read().inputFiles()}
    assert len(active_parts) == 3 and active_parts.isdisjoint(
        path.rsplit("/", 1)[1] for path in table.superseded()
    )


@pytest.mark.parametrize("exchange", ["json", "orc"])
def test_copy_table_preserves_types_and_values(spark, frame, tmp_path, exchange):
    schema = "text string, number double, at timestamp_ntz, zoned timestamp, day date, money decimal(18,2)"
    ts = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        ("", 0.1 + 0.2, ts, ts.replace(tzinfo=UTC), date(1900, 1, 1), Decimal("-0.01")),
        (
            '{"a": "b\\n"}\r\n\u2028ゾ\U0001f600\0',
            float("inf"),
            ts.replace(microsecond=0),
            None,
            None,
            None,
        ),
        ("NaN", 5e-324, None, None, None, None),
        *[(None,) * 6] * 2,
    ]
    source = Dataset(f"{tmp_path}/source")
    target = Dataset(f"{tmp_path}/target")
    original_df = source.replace(frame(rows, schema))
    extract = Dataset(f"{tmp_path}/extract", exchange)
    for _ in range(2):
        copied_df = copy_table(spark, source, target, extract)
    assert copied_df.dtypes == extract.read(spark).dtypes == original_df.dtypes
    assert collect_rows(copied_df) == collect_rows(original_df)


@pytest.mark.parametrize("target", ["a/source", "a", "a/source/../source/inside"])
def test_copy_table_rejects_target_overlapping_source(spark, tmp_path, target):
    with pytest.raises(ValueError):
        copy_table(
            spark, Dataset(f"{tmp_path}/a/source"), Dataset(f"{tmp_path}/{target}")
        )


def test_topic_pattern_respects_include_lists():
    topics = [
        "cdc.public.user",
        "cdc.public.user_note",
        "cdc.audit.user",
        "cdcxpublic.user",
    ]
    user_pattern = broker.build_topic_pattern("cdc", ["public"], ["user"])
    assert [name for name in topics if re.fullmatch(user_pattern, name)] == topics[:1]
    assert [
        name for name in topics if re.fullmatch(broker.build_topic_pattern("cdc"), name)
    ] == topics[:3]


def test_json_topics_can_be_read_from_kafka(spark, frame, tmp_path, monkeypatch):
    # Synthetic message values: an event, invalid UTF-8 bytes and a tombstone.
    values = [b'{"op": "c"}', b"\xff\xfe", None]
    records = [
        (None, value, PAYMENT_TOPIC, 0, offset, datetime.now(UTC))
        for offset, value in enumerate(values)
    ]
    table = Table(
        "dump",
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    write_table(frame(records, table.schema), str(tmp_path), table.name)
    fake_streams = {
        re.escape(PAYMENT_TOPIC): broker.rename_kafka_columns(
            stream_table(spark, str(tmp_path), table)
        )
    }
    monkeypatch.setattr(
        broker, "read_topics", lambda spark, servers, pattern: fake_streams[pattern]
    )
    landed_df = streams.stream_landing(
        spark, "kafka://broker.example:9092", {PAYMENT_TOPIC: PAYMENT_ROW}
    )
    assert collect_rows(landed_df, "record_offset", "op") == [
        (0, "c"),
        (1, None),
        (2, None),
    ]


def test_lookup_prunes_files_by_key_range(
    spark, frame, tmp_path, monkeypatch, split_hot_keys
):
    monkeypatch.setattr(merge_table, "ROWS_PER_FILE", 100)
    table = MergeTable(
        spark, str(tmp_path), spark.range(0).schema, lambda df: df.distinct(), key="id"
    )
    for batch_id in range(2):
        table.merge(spark.range(batch_id, 4000, 2), batch_id)
    matched_df = table.lookup(
        frame([(0,), (1999,), (5000,), (None,)], "id bigint"), before=2
    )
    assert collect_rows(matched_df) == [(0,), (1999,)]
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (2, 40)


@pytest.mark.parametrize("max_keys", [0, 10])
def test_read_merges_only_changed_keys_when_below_threshold(
    frame, tmp_path, monkeypatch, split_hot_keys, max_keys
):
    monkeypatch.setattr(merge_table, "MAX_SCREENED_KEYS", max_keys)
    batches = [
        [(key, 1) for key in (None, *range(100))],
        [(None, 2), (5, 2)],
        [(5, 4), (100, 4)],
    ]
    dfs = [frame(rows, "key bigint, total bigint") for rows in batches]
    input_counts = []

    def sum_by_key(df):
        input_counts.append(df.count())
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    table = MergeTable(
        dfs[0].sparkSession,
        str(tmp_path),
        dfs[0].schema,
        sum_by_key,
        key="key",
        in_ranges=False,
    )
    for batch_id, batch_df in enumerate(dfs):
        table.merge(batch_df, batch_id)
    assert_same_rows(
        table.read().collect(), (dict(batches[0]) | {None: 3, 5: 7, 100: 4}).items()
    )
    assert input_counts[-1] == (6 if max_keys else 105)


def test_merge_table_expires_only_superseded_parts_written_by_same_instance(
    spark, tmp_path
):
    for batch_ids in (range(2), range(2, 8)):
        table = MergeTable(
            spark,
            str(tmp_path),
            spark.range(0).schema,
            lambda df: df,
            fan_in=2,
            expire=True,
        )
        for batch_id in batch_ids:
            table.merge(spark.range(batch_id, batch_id + 1), batch_id)
    spark.range(99).write.parquet(f"{tmp_path}/batches-000000008-000000008.uncommitted")
    assert collect_rows(table.read()) == [(batch_id,) for batch_id in range(8)]
    remaining_parts = {
        tuple(map(int, re.findall(r"\d+", path.stem)))
        for path in tmp_path.iterdir()
        if path.is_dir()
    }
    assert {(0, 0), (1, 1), (0, 1)} < remaining_parts and remaining_parts.isdisjoint(
        {(2, 2), (3, 3), (4, 4), (5, 5)}
    )
