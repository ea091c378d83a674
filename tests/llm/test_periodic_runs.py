"""Tests for periodic run detection against a brute-force search over all periods and positions."""

from __future__ import annotations

import hashlib
from fractions import Fraction
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import jobs
from millrace.llm.batches import sizes_to_offsets
from millrace.llm.documents import DOCUMENTS
from millrace.llm.periodic_runs import collapse_runs, find_runs, summarise_runs
from millrace.llm.suffix_trees import SuffixForest
from tests.llm.samples import EDGE_CASE_DOCS, INVALID_ID_DOCS
from tests.support import assert_same_rows, collect_rows

TEXTS = st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4)


def reference_runs(words, min_length=6, min_repeats=4):
    word_to_id = {word: i for i, word in enumerate(words)}
    word_ids = np.array([word_to_id[word] for word in words])
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.concatenate(
            [[False], word_ids[:-period] == word_ids[period:], [False]]
        )
        starts, ends = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        lengths = ends - starts + period
        for i in np.flatnonzero(lengths >= max(min_length, min_repeats * period)):
            periods.setdefault((int(starts[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_collapse(text):
    words = (text or "").encode().split()
    runs = reference_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        b" ".join(
            word for i, word in enumerate(words) if i not in dropped_indices
        ).decode(),
    )


def reference_summary(text):
    _, runs, collapsed = reference_collapse(text)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialised_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        hashlib.sha256(content.encode()).hexdigest()
        for content in (serialised_runs, collapsed)
    )
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def assert_collapsed(collapsed_df, docs):
    rows = [
        (row.doc_id, row.n_words, list(map(tuple, row.runs)), row.collapsed)
        for row in collapsed_df.collect()
    ]
    assert_same_rows(
        rows, [(doc_id, *reference_collapse(text)) for doc_id, text in docs]
    )


@settings(deadline=None)
@given(TEXTS)
def test_suffix_ranks_and_common_prefix_lengths_match_brute_force(texts):
    texts = [[word_id + 1 for word_id in text] + [0] for text in texts]
    offsets = sizes_to_offsets(list(map(len, texts)))
    forest = SuffixForest(np.concatenate(texts), offsets)
    for start, text in zip(offsets, texts, strict=False):
        positions = range(len(text))
        assert np.argsort(forest.ranks[start:][: len(text)]).tolist() == sorted(
            positions, key=lambda i: text[i:]
        )
        pairs = np.array(list(combinations(positions, 2)), int).reshape(-1, 2)
        expected = [len(commonprefix([text[i:], text[j:]])) for i, j in pairs]
        assert forest.common_extension(*(pairs + start).T).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.integers(2, 6), st.integers(2, 4))
def test_every_run_is_found_once(texts, min_length, min_repeats):
    word_ids = np.array(sum(texts, []), np.int32)
    sizes = np.array(list(map(len, texts)))
    expected = [
        [i, *run]
        for i, text in enumerate(texts)
        for run in reference_runs(text, min_length, min_repeats)
    ]
    assert find_runs(word_ids, sizes, min_length, min_repeats).T.tolist() == expected


def test_sample_corpus(spark, data_dir):
    assert_collapsed(
        jobs.collapsed_texts(spark, data_dir),
        collect_rows(DOCUMENTS.read(spark, data_dir), "doc_id", "text"),
    )


def test_edge_case_rows_nested_runs_and_ties(corpus):
    nested_text = "x " + ("a " * 6 + "b\n") * 4 + "y"
    tied_text = "a b " * 6 + "c " * 6
    docs = [
        *EDGE_CASE_DOCS,
        *INVALID_ID_DOCS,
        (60, nested_text),
        (61, tied_text),
        (62, "a " * 5),
        (63, "a b a b a b a"),
    ]
    collapsed_df = collapse_runs(corpus(docs))
    assert_collapsed(collapsed_df, docs)
    assert collect_rows(collapsed_df.where("doc_id = 60"), "collapsed") == [
        ("x a b y",)
    ]
    summary_df = summarise_runs(collapsed_df)
    assert_same_rows(
        summary_df.collect(),
        [(doc_id, *reference_summary(text)) for doc_id, text in docs],
    )
    assert collect_rows(
        summary_df.where("doc_id = 61"), "n_runs", "start", "period", "exponent_milli"
    ) == [(2, 0, 2, 6000)]


def test_very_long_repetition_is_a_single_run(corpus):
    (row,) = collapse_runs(
        corpus([(1, "so " + "on and " * 150_000 + "done")])
    ).collect()
    assert (list(map(tuple, row.runs)), row.collapsed) == (
        [(1, 300_000, 2)],
        "so on and done",
    )


def test_empty_input(corpus):
    assert summarise_runs(collapse_runs(corpus([]))).isEmpty()
    assert collect_rows(collapse_runs(corpus([(1, None)]))) == [(1, 0, [], "")]
    with pytest.raises(ValueError):
        collapse_runs(corpus([]), min_repeats=1)
