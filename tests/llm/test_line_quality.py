"""Tests for the line quality model: exact inference against brute-force enumeration, and held-out accuracy."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from millrace.llm import jobs, line_quality
from millrace.llm.chain_crf import ChainCrf
from millrace.llm.documents import DOCUMENTS, LABELS
from millrace.llm.line_quality import score_quality, train_quality_model
from millrace.sources.storage import write_table
from tests.llm.samples import EDGE_CASE_DOCS, INVALID_ID_DOCS, prose
from tests.support import collect_rows

LABELLED_SCHEMA = "doc_id bigint, label int"


def junk(seed):
    """Return deliberately corrupted prose to use as a low-quality example."""
    return prose(seed).replace(" ", "### ")


def enumerate_labellings(model, features):
    """Return all possible label sequences for one chain and their probabilities."""
    paths = np.array(list(product((0, 1), repeat=len(features))))
    weights = np.exp(
        paths @ features @ model.weights
        + model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    return paths, weights / weights.sum()


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(10, 3))
    distributions = (
        enumerate_labellings(model, chain) for chain in np.split(features, [6, 7])
    )
    expected = np.concatenate([probs @ paths for paths, probs in distributions])
    assert np.allclose(model.marginals(features, np.array([6, 0, 1, 3])), expected)


def test_fit_recovers_true_model_from_sampled_labels():
    rng = np.random.default_rng(2)
    true_model = ChainCrf(np.array([1.5, -1.0]), np.array([[1.0, -0.5], [0.0, 0.7]]))
    features = rng.normal(size=(8000, 2))
    distributions = (
        enumerate_labellings(true_model, chain) for chain in np.split(features, 2000)
    )
    labels = np.concatenate(
        [rng.choice(paths, p=probs) for paths, probs in distributions]
    )
    chain_lengths = np.full(2000, 4)
    fitted_model = ChainCrf.fit(features, labels, chain_lengths)
    assert (
        np.abs(
            fitted_model.marginals(features, chain_lengths)
            - true_model.marginals(features, chain_lengths)
        ).max()
        < 0.06
    )


def test_held_out_accuracy(spark, data_dir):
    held_out_df = (
        jobs.quality_scores(spark, data_dir)
        .where("held_out")
        .join(LABELS.read(spark, data_dir), "doc_id")
    )
    recalls = dict(
        collect_rows(
            held_out_df.groupBy("quality").agg(F.expr("avg(int(predicted = quality))"))
        )
    )
    assert recalls[0] >= 0.95 and recalls[1] >= 0.95


def test_job_scores_match_brute_force_without_label_leakage(spark, data_dir, tmp_path):
    docs_df = DOCUMENTS.read(spark, data_dir)
    labels_df = LABELS.read(spark, data_dir)
    held_out_ids = {
        doc_id
        for (doc_id,) in collect_rows(docs_df, "doc_id")
        if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    is_held_out = F.col("doc_id").isin(held_out_ids)
    write_table(docs_df, str(tmp_path), "documents")
    write_table(
        labels_df.withColumn(
            "quality", (F.col("quality") + is_held_out.cast("int")) % 2
        ),
        str(tmp_path),
        "labels",
    )
    predictions = {
        row.doc_id: row for row in jobs.quality_scores(spark, str(tmp_path)).collect()
    }
    assert {
        doc_id for doc_id, row in predictions.items() if row.held_out
    } == held_out_ids

    model = train_quality_model(
        docs_df, labels_df.where(~is_held_out).withColumnRenamed("quality", "label")
    )
    short_docs = collect_rows(
        docs_df.where("size(split(text, '\\n')) <= 8"), "doc_id", "text"
    )
    for doc_id, text in short_docs:
        features, line_lengths, line_counts = line_quality._extract_line_features(
            pa.array([text])
        )
        paths, probs = enumerate_labellings(
            model, line_quality._add_neighbour_features(features, line_counts)
        )
        expected_score = np.average(probs @ paths, weights=line_lengths)
        assert np.isclose(predictions[doc_id].score, expected_score) and predictions[
            doc_id
        ].predicted == (expected_score >= 0.7)
    assert len(short_docs) > 100


def test_document_score_is_length_weighted_mean_of_line_scores(frame, corpus):
    docs_df = corpus(
        [(i, (junk, prose)[i % 2](i)) for i in range(100, 200)]
        + EDGE_CASE_DOCS
        + INVALID_ID_DOCS
    )
    labels_df = frame(
        [(i, i % 2) for i in range(100, 200)] + [(None, 1), (50, None), (10, 1)],
        LABELLED_SCHEMA,
    )
    model = train_quality_model(docs_df, labels_df, max_documents=80, max_lines=200)
    mixed_row = score_quality(
        corpus([(1, f"{prose(1)}\n\n{junk(2)}")]), model, with_lines=True
    ).first()
    assert [score > 0.5 for score in mixed_row.line_scores] == [True] * 3 + [False] * 3
    line_lengths = [
        len(line) for line in f"{prose(1)}\n{junk(2)}".encode().splitlines()
    ]
    assert np.isclose(
        mixed_row.score, np.average(mixed_row.line_scores, weights=line_lengths)
    )
    scores = collect_rows(score_quality(docs_df, model))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[doc_id] for doc_id, _ in EDGE_CASE_DOCS[:3]] == [0, 0, 0]


def test_no_labels_and_empty_table(frame, corpus):
    model = train_quality_model(corpus([]), frame([], LABELLED_SCHEMA))
    assert collect_rows(score_quality(corpus([(1, "Text.")]), model)) == [(1, 0.5)]
    assert score_quality(corpus([]), model).isEmpty()
