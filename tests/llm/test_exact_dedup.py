"""Tests for exact deduplication, snapshots and fuse filters."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from millrace.llm import documents, jobs, jobs_sql
from millrace.llm.documents import filter_kept_documents
from millrace.llm.exact_dedup import (
    Snapshot,
    find_duplicates_across_snapshots,
    find_exact_duplicates,
)
from millrace.llm.fuse_filter import FuseFilter
from tests.llm.samples import EDGE_CASE_DOCS, INVALID_ID_DOCS
from tests.support import assert_matches_sql, collect_rows


def reference_dedup_results(docs):
    normalised_texts = {
        doc_id: b"".join((text or "").encode().split()) for doc_id, text in docs
    }
    for doc_id, normalised in sorted(normalised_texts.items()):
        group = sorted(
            (-len(text or ""), other_id)
            for other_id, text in docs
            if normalised_texts[other_id] == normalised
        )
        yield doc_id, group[0][1], len(group), group[0][1] == doc_id, hashlib.sha256(
            normalised
        ).hexdigest()


@pytest.mark.parametrize("size", [0, 1, 2, 7, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63 - 1, size + 50_000)
    fuse_filter = FuseFilter.build(np.tile(keys[:size], 2))
    assert fuse_filter.contains(keys[:size]).all()
    assert fuse_filter.contains(keys[size:]).mean() < 0.006
    assert len(fuse_filter.cells) < 1.2 * size + 500


def test_sample_corpus(spark, data_dir):
    assert_matches_sql(
        jobs.exact_duplicate_groups(spark, data_dir),
        jobs_sql.EXACT_DUPLICATE_GROUPS,
        data_dir,
    )


def test_edge_case_texts_and_hot_key_in_three_batches(corpus, split_hot_keys):
    docs = EDGE_CASE_DOCS + [(100 + i, "hot" + " " * (i % 3)) for i in range(20)]
    assert collect_rows(
        find_exact_duplicates(corpus(docs), batches=3).drop("doc_key")
    ) == list(reference_dedup_results(docs))


def test_input_is_scanned_twice_regardless_of_batch_count(spark, corpus):
    docs_df = corpus([(doc_id, f"text {doc_id % 30}") for doc_id in range(100)])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        find_exact_duplicates(docs_df.mapInArrow(count_rows, docs_df.schema), batches=3)
        .where("kept")
        .count()
        == 30
    )
    assert rows_read.value == 200


def test_hash_collisions_do_not_merge_distinct_documents(corpus):
    snapshots = [
        Snapshot.freeze(corpus(EDGE_CASE_DOCS[start::2]), digest_bits=1)
        for start in (0, 1)
    ]
    assert collect_rows(
        find_duplicates_across_snapshots(snapshots).drop("doc_key")
    ) == list(reference_dedup_results(EDGE_CASE_DOCS))


def test_stored_snapshot_prefilters_new_batch_and_cannot_be_overwritten(
    corpus, tmp_path
):
    old_df, new_df = (
        corpus([(doc_id, f"text {doc_id}") for doc_id in range(start, start + 500)])
        for start in (0, 450)
    )
    Snapshot.freeze(old_df, str(tmp_path))
    assert (
        50
        <= Snapshot(old_df, str(tmp_path)).screen(Snapshot.freeze(new_df)).count()
        < 60
    )
    with pytest.raises(FileExistsError):
        Snapshot.freeze(new_df, str(tmp_path))


@pytest.mark.parametrize("max_broadcast_keys", [0, documents.MAX_BROADCAST_KEYS])
def test_null_and_duplicate_ids(corpus, monkeypatch, max_broadcast_keys):
    monkeypatch.setattr(documents, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    docs_df = corpus(INVALID_ID_DOCS)
    result_df = find_exact_duplicates(docs_df, batches=1)
    expected = [
        (50, 50, 2),
        (51, 51, 2),
        (51, 51, 2),
        (52, 52, 1),
        (52, 52, 1),
        (None, 50, 2),
    ]
    assert collect_rows(result_df, "doc_id", "keep_id", "group_size") == expected
    assert collect_rows(
        filter_kept_documents(docs_df, result_df), "doc_id", "text"
    ) == sorted(set(INVALID_ID_DOCS[1:]))


def test_empty_table(corpus):
    assert find_exact_duplicates(corpus([])).isEmpty()
