"""Tests for the unigram and context tree weighting (CTW) language models against reference implementations."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import jobs
from millrace.llm.documents import DOCUMENTS
from millrace.llm.lm_scoring import score_documents
from tests.llm.samples import EDGE_CASE_DOCS, INVALID_ID_DOCS
from tests.support import assert_same_rows, collect_rows

WORD_SCORE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def tokenize(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def reference_word_scores(docs, is_train):
    train_counts = Counter(
        token for doc_id, text in docs if is_train(doc_id) for token in tokenize(text)
    )
    total = train_counts.total()
    for doc_id, text in docs:
        token_counts = [train_counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(train_counts) + 1)))
            for count in token_counts
        )
        yield doc_id, not is_train(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), total, score


def count_bit_decisions(text, depth):
    """Count occurrences of each (bit prefix, context, bit) tuple."""
    padded = bytes(depth) + b" ".join(tokenize(text))
    ngram_counts = Counter(
        padded[i : i + depth + 1] for i in range(len(padded) - depth)
    )
    decision_counts = Counter()
    for ngram, count in ngram_counts.items():
        for bit_index, bit in enumerate(bits := f"{ngram[-1]:08b}"):
            decision_counts[bits[:bit_index], ngram[:-1], int(bit)] += count
    return decision_counts


def build_tree_predictor(train_texts, depth):
    """Build a CTW predictor that returns log10(weighted probability with a bit decision added / without it)."""
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for (bit_prefix, context, bit), count in sum(
        (count_bit_decisions(text, depth) for text in train_texts), Counter()
    ).items():
        for start in range(depth + 1):
            counts[bit_prefix, context[start:]][bit] += count
            children[bit_prefix, context[start:]] |= (
                {context[start - 1 :]} if start else set()
            )

    @cache
    def weighted_log_prob(bit_prefix, node, context=None, bit=None):
        zeros, ones = (
            count + (bit == value)
            for value, count in enumerate(counts[bit_prefix, node])
        )
        kt_log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) == depth:
            return kt_log_prob
        on_path = set() if context is None else {context[-len(node) - 1 :]}
        off_path_log_prob = sum(
            weighted_log_prob(bit_prefix, child)
            for child in children[bit_prefix, node] - on_path
        )
        return np.logaddexp(
            kt_log_prob,
            off_path_log_prob
            + sum(
                weighted_log_prob(bit_prefix, child, context, bit) for child in on_path
            ),
        ) - math.log(2)

    return lambda bit_prefix, context, bit: (
        weighted_log_prob(bit_prefix, b"", context, bit)
        - weighted_log_prob(bit_prefix, b"")
    ) / math.log(10)


@pytest.mark.parametrize(
    ("depth", "max_broadcast_entries"), [(0, 0), (2, 20), (4, 10**6)]
)
def test_edge_case_rows(corpus, depth, max_broadcast_entries):
    def is_train(doc_id):
        return doc_id is not None and doc_id % 2 == 0

    docs = EDGE_CASE_DOCS + INVALID_ID_DOCS
    scored_rows = score_documents(
        corpus(docs), F.col("doc_id") % 2 == 0, depth, max_broadcast_entries
    ).collect()
    assert_same_rows(
        (row[:6] for row in scored_rows), reference_word_scores(docs, is_train)
    )
    predict = build_tree_predictor(
        [text for doc_id, text in docs if is_train(doc_id)], depth
    )
    expected = [
        sum(
            count * predict(*decision)
            for decision, count in count_bit_decisions(text, depth).items()
        )
        for _, text in docs
    ]
    assert sorted(row.score for row in scored_rows) == pytest.approx(
        sorted(expected), rel=1e-6
    )


def test_sample_corpus(spark, data_dir):
    docs = collect_rows(DOCUMENTS.read(spark, data_dir), "doc_id", "text")
    scored_df = jobs.language_model_scores(spark, data_dir)
    assert_same_rows(
        collect_rows(scored_df, *WORD_SCORE_COLUMNS),
        reference_word_scores(docs, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 != 1),
    )
    assert scored_df.where("held_out").agg(F.median("bits_per_byte")).first()[0] < 3


def test_no_training_rows_and_empty_table(corpus):
    untrained_row = score_documents(corpus([(1, "ab")]), F.lit(False), depth=1).first()
    assert (untrained_row.train_tokens, untrained_row.bits_per_byte) == (
        0,
        pytest.approx(8),
    )
    assert score_documents(corpus([]), F.lit(True), depth=1).isEmpty()
