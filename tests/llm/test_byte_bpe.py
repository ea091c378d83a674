"""Test byte-level BPE for parity with tiktoken and for lossless round trips."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import jobs, vocabulary
from millrace.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
    round_trip_digests,
)
from millrace.llm.documents import DOCUMENTS
from tests.llm.samples import EDGE_CASE_DOCS, INVALID_ID_DOCS, prose
from tests.support import assert_same_rows, collect_rows

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def codec():
    return ByteBpe.from_rank_file(vocabulary.resolve_vocabulary_file(RANKS_FILE))


@pytest.fixture(scope="module")
def encode():
    lines = map(
        bytes.split,
        vocabulary.resolve_vocabulary_file(RANKS_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, max_examples=300)
@given(
    st.text(
        st.characters(exclude_categories=["Cn", "Cs"])
        | st.sampled_from(" \n\t\x1c'sea1.")
    )
)
def test_token_ids_match_tiktoken(codec, encode, text):
    assert codec.encode(pa.array([text]))[0].tolist() == encode(text)


def test_full_cache_does_not_affect_encoding(codec, encode, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_MEMO_BYTES", 500)
    for text in map(prose, range(5)):
        assert codec.encode(pa.array([text]))[0].tolist() == encode(text)


def test_merges_follow_rank_order_and_exact_matches_skip_merging():
    small_codec = ByteBpe([*SINGLE_BYTES, b"bc", b"ab", b"aa", b"xyz"])
    assert [
        ids.tolist() for ids in small_codec.encode(pa.array(["abc", "aaa", "xyz"]))
    ] == [[97, 256], [258, 97], [259]]
    with pytest.raises(ValueError, match="256 single bytes"):
        ByteBpe(SINGLE_BYTES[1:])


def test_digests_match_reference_for_sample_corpus_and_edge_cases(
    spark, corpus, data_dir, codec, encode
):
    def compute_digests(doc_id, text):
        ids = np.array(encode(text or ""), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )

    docs = collect_rows(DOCUMENTS.read(spark, data_dir), "doc_id", "text")
    assert collect_rows(jobs.token_round_trips(spark, data_dir)) == [
        compute_digests(*doc) for doc in docs
    ]
    for docs in (EDGE_CASE_DOCS + INVALID_ID_DOCS, []):
        assert_same_rows(
            round_trip_digests(corpus(docs), codec).collect(),
            [compute_digests(*doc) for doc in docs],
        )


def test_round_trip_preserves_edge_case_documents(frame, corpus, codec, encode):
    docs = EDGE_CASE_DOCS + INVALID_ID_DOCS
    encoded_df = encode_documents(corpus(docs), codec)
    assert_same_rows(
        encoded_df.collect(), [(doc_id, encode(text or "")) for doc_id, text in docs]
    )
    assert_same_rows(
        decode_documents(encoded_df, codec).collect(),
        [(doc_id, (text or "").encode()) for doc_id, text in docs],
    )
    with_nulls_df = frame(
        [(1, None), (2, [0, None]), (3, [0])], "doc_id bigint, ids array<int>"
    )
    assert collect_rows(decode_documents(with_nulls_df, codec)) == [
        (1, None),
        (2, None),
        (3, b"!"),
    ]
    assert decode_documents(encode_documents(corpus([]), codec), codec).isEmpty()
