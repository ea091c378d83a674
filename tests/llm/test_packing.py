"""Tests for sequence packing: plans stay within their bounds and chunks match full-text tokenisation."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import jobs, packing
from millrace.llm.documents import DOCUMENTS
from millrace.llm.packing import (
    DocumentEncoder,
    assemble_sequences,
    pack_documents,
    load_word_encoder,
)
from millrace.llm.packing_plan import non_negative_least_squares, plan_layouts
from millrace.llm.vocabulary import resolve_vocabulary_file
from millrace.session import session_settings
from tests.llm.samples import EDGE_CASE_DOCS, INVALID_ID_DOCS
from tests.support import get_physical_plan, collect_rows


def reference_chunks(docs, capacity):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_file("word_bpe_49k.json")))
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(
                np.array(chunk, "<u4")
            )


def assert_tightly_packed(packed_df, docs, capacity):
    chunks = Counter(
        collect_rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
    )
    assert chunks == Counter(reference_chunks(docs, capacity))
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= 1.005 * sequence_lengths.total() / capacity + 1


def test_non_negative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(1)
    matrix = rng.random((12, 40))
    target = rng.normal(1, 2, 12)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        (solution >= 0).all()
        and (neg_gradient < 1e-7).all()
        and np.allclose(neg_gradient[solution > 0], 0)
    )


@settings(deadline=None, max_examples=30)
@given(st.dictionaries(st.integers(1, 200), st.integers(1, 10**11), max_size=30))
def test_plan_allocates_one_slot_per_chunk(histogram):
    slot_counts = Counter()
    for layout in plan_layouts(histogram, 200):
        assert (
            layout.repeats > 0
            and 200 - sum(length * count for length, count in layout.runs)
            == layout.room
            >= 0
        )
        for length, count in layout.runs:
            slot_counts[length] += count * layout.repeats
    assert slot_counts == histogram


def test_plan_is_optimal_where_greedy_packing_is_not():
    layouts = plan_layouts({1792: 10**9, 1152: 2 * 10**9}, 4096)
    assert sum(layout.repeats for layout in layouts) == 10**9


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(1)
    fragments = [
        *"aZJ.,!)' \n\t1é\u0301\u030c\xa0İΣ😀\x1c\x85_",
        "'s",
        "'ll",
        "<|endoftext|>",
        "word",
    ]
    texts = pa.array(
        ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)]
        + ["\u0958a b"]
    )
    expected = DocumentEncoder(resolve_vocabulary_file("word_bpe_49k.json"), 1).encode(
        texts
    )
    assert list(map(list, load_word_encoder().encode(texts))) == list(
        map(list, expected)
    )


def test_sample_corpus(spark, data_dir):
    docs = collect_rows(DOCUMENTS.read(spark, data_dir), "doc_id", "text")
    assert_tightly_packed(jobs.packed_pieces(spark, data_dir), docs, 4096)


@pytest.mark.parametrize("by_word", [True, False])
def test_edge_case_rows_and_skewed_chunk_lengths(corpus, by_word):
    docs = (
        EDGE_CASE_DOCS
        + INVALID_ID_DOCS
        + [(100 + i, "a " * (3, 255, 256)[i % 3]) for i in range(90)]
    )
    encoder = DocumentEncoder(resolve_vocabulary_file("word_bpe_49k.json"), 1, by_word)
    packed_df = pack_documents(corpus(docs), encoder, 256, with_ids=True)
    assert_tightly_packed(packed_df, docs, 256)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == row.ids
        for row in packed_df.collect()
    )


def test_identical_chunks_are_not_ranked_in_one_task(spark, rows_per_task):
    docs_df = spark.range(0, 800, numPartitions=8).selectExpr(
        "IF(id < 8, id, NULL) AS doc_id", "'a b c' AS text"
    )
    packed_df = pack_documents(docs_df, load_word_encoder(), 64)
    assert_tightly_packed(packed_df, collect_rows(docs_df), 64)
    assert max(rows_per_task(packed_df)) <= 400


def test_empty_table(corpus):
    assert pack_documents(corpus([]), load_word_encoder()).isEmpty()
    assert assemble_sequences(
        pack_documents(corpus([]), load_word_encoder(), with_ids=True)
    ).isEmpty()


def test_token_ids_are_not_shuffled_unless_counts_exceed_broadcast_limit(
    spark, monkeypatch
):
    docs_df = spark.range(0, 400, numPartitions=20).selectExpr(
        "id AS doc_id", "repeat('a ', int(id % 7)) AS text"
    )
    packed_df = pack_documents(docs_df, load_word_encoder(), 64, with_ids=True)
    assert "hashpartitioning" not in get_physical_plan(packed_df)
    assert_tightly_packed(packed_df, collect_rows(docs_df), 64)
    monkeypatch.setattr(packing, "MAX_BROADCAST_KEYS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_rows(
            pack_documents(docs_df, load_word_encoder(), 64, with_ids=True)
        ) == collect_rows(packed_df)
