"""Tests for language identification against exact n-gram sets and held-out labels. The languages are synthetic."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from millrace.llm import jobs, language_id
from millrace.llm.documents import DOCUMENTS
from millrace.llm.language_id import (
    NGRAM_ORDERS,
    identify_languages,
    train_language_filters,
)
from millrace.sources.storage import write_table
from tests.llm.samples import EDGE_CASE_DOCS, INVALID_ID_DOCS, prose
from tests.support import assert_same_rows, collect_rows

LABELLED_SCHEMA = "lang string, text string"


def extract_ngrams(text):
    padded = " " + "".join(
        f"{word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())
    )
    return [
        padded[i : i + order]
        for order in NGRAM_ORDERS
        for i in range(len(padded) - order + 1)
    ]


def generate_language_text(lang_index, num_words, seed=0):
    """Generate random words from an alphabet that overlaps with those of nearby language indices."""
    rng = random.Random(f"{lang_index} {seed}")
    alphabet = "abcdefghijklmnopqrstuvwxyzäéñжыя日本語"[2 * lang_index :][:7]
    return ", ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))).title()
        for _ in range(num_words)
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs_df = DOCUMENTS.read(spark, data_dir)
    predictions = collect_rows(jobs.document_languages(spark, data_dir))
    labels = dict(collect_rows(docs_df, "doc_id", "lang"))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in labels
    ]
    assert np.mean([row[2] == labels[row[0]] for row in predictions if row[1]]) > 0.97
    mislabelled_df = docs_df.withColumn(
        "lang", F.expr("IF(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    ).repartition(3)
    write_table(
        mislabelled_df.withColumn("source", F.lit("other")), str(tmp_path), "documents"
    )
    assert collect_rows(jobs.document_languages(spark, str(tmp_path))) == predictions


def test_large_filters_match_exact_ngram_coverage(corpus):
    train_texts = {
        f"l{lang_index:02}": generate_language_text(lang_index, 300)
        for lang_index in range(14)
    }
    filters = train_language_filters(
        corpus(list(train_texts.items()), LABELLED_SCHEMA),
        min_share=0.0005,
        slot_bits=21,
    )
    counts_by_lang = {
        lang: Counter(extract_ngrams(text)) for lang, text in train_texts.items()
    }
    test_texts = [
        generate_language_text(lang_index, 40, seed=1) for lang_index in range(14)
    ]
    expected = []
    for doc_id, text in enumerate(test_texts):
        ngram_hits = (
            [counts[ngram] >= 0.0005 * counts.total() for ngram in extract_ngrams(text)]
            for counts in counts_by_lang.values()
        )
        *_, second_best, best = sorted(map(np.mean, ngram_hits))
        expected.append(
            (
                doc_id,
                f"l{doc_id:02}",
                pytest.approx(best),
                pytest.approx(best - second_best),
            )
        )
    assert (
        collect_rows(identify_languages(corpus(list(enumerate(test_texts))), filters))
        == expected
    )


def test_saturated_filter_false_positives_do_not_cause_misclassification(corpus):
    rows = [
        ("crowded", generate_language_text(0, 9000)),
        ("crowded", generate_language_text(3, 9000)),
        ("sparse", generate_language_text(12, 30)),
    ]
    filters = train_language_filters(corpus(rows, LABELLED_SCHEMA), slot_bits=13)
    (language,), (score,), (margin,) = filters.identify(
        pa.array([generate_language_text(12, 2000, seed=1)])
    )
    assert (
        language == "sparse"
        and filters.false_positive_rates[0] > score
        and margin > 0.2
    )


def test_edge_case_rows_and_ties(corpus):
    filters = train_language_filters(
        corpus(
            [("b", prose(7)), ("a", prose(7)), ("b", None), (None, "жыя")],
            LABELLED_SCHEMA,
        )
    )
    docs = [
        *EDGE_CASE_DOCS,
        *INVALID_ID_DOCS,
        (60, "12 + 3 = 15 😀"),
        (61, "́"),
        (62, "ж"),
    ]
    predictions = identify_languages(corpus(docs), filters).collect()
    expected = [
        (doc_id, "b" if regex.search(r"\p{L}", text or "") else "und")
        for doc_id, text in docs
    ]
    assert_same_rows([row[:2] for row in predictions], expected)
    assert all(
        0 <= row.score <= (row.lang_pred != "und") and row.margin == 0
        for row in predictions
    )


def test_empty_input_and_too_many_languages(corpus, monkeypatch):
    untrained_filters = train_language_filters(corpus([], LABELLED_SCHEMA))
    assert collect_rows(
        identify_languages(corpus([(1, "words")]), untrained_filters)
    ) == [(1, "und", 0, 0)]
    assert identify_languages(corpus([]), untrained_filters).isEmpty()
    empty_text_filters = train_language_filters(corpus([("a", "")], LABELLED_SCHEMA))
    assert collect_rows(
        identify_languages(corpus([(1, "words")]), empty_text_filters)
    ) == [(1, "a", 0, 0)]
    monkeypatch.setattr(language_id, "MAX_FILTER_BYTES", 1 << language_id.SLOT_BITS)
    with pytest.raises(ValueError, match="8 languages"):
        train_language_filters(
            corpus([(str(i), "text") for i in range(9)], LABELLED_SCHEMA)
        )
