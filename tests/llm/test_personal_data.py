"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from itertools import product

import pytest

from millrace.llm import jobs
from millrace.llm.documents import DOCUMENTS
from millrace.llm.label_model import CandidateEvidence, LabelModel, SpanClassifier
from millrace.llm.personal_data import (
    find_personal_data,
    redact_documents,
    train_span_classifier,
)
from millrace.sources.storage import write_table
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    INVALID_ID_DOCS,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    checksum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits(value)))
    )
    return 12 <= len(digits(value)) <= 19 and checksum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def reference_report(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, pii_type, match.end())
        for rule_index, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_PII_RULES.items()
        )
        for match in re.finditer(
            pattern, text if re.search("[@0-9]", text or "") else ""
        )
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{pii_type}:{start}:{end}" for start, _, pii_type, end in spans
    )
    counts = (
        sum(span[2] == pii_type for span in spans) for pii_type in REFERENCE_PII_RULES
    )
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_base_spans_match_reference_regexes(spark, frame, data_dir, tmp_path):
    rng = random.Random(1)
    parts = [
        *"a_@.-+ (1😀\n",
        "b@c.de",
        "0.1.",
        "255",
        "256",
        "007",
        "4111111111111111",
        "+44 20 7946 0000",
        "1.2.3.4",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "1 " * 40_000,
        "a@b" + ".c" * 40_000,
        "é 10.0.0.1, " * 5000,
    ]
    docs = list(
        enumerate(
            texts
            + [
                text
                for (text,) in collect_rows(DOCUMENTS.read(spark, data_dir), "text")
            ]
        )
    )
    write_table(frame(docs, DOCS_SCHEMA), str(tmp_path), "documents")
    report_df = jobs.personal_data_report(spark, str(tmp_path))
    assert collect_rows(report_df.drop("spans")) == [
        reference_report(*doc) for doc in docs
    ]
    for spans, digest in collect_rows(report_df, "spans", "base_sha256"):
        parsed_spans = [span.split(":") for span in spans.split(",") if span]
        assert [int(span[1]) for span in parsed_spans] == sorted(
            int(span[1]) for span in parsed_spans
        )
        base_spans = ",".join(
            ":".join(span) for span in parsed_spans if span[0] in REFERENCE_PII_RULES
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == digest
    assert not any(
        node in get_physical_plan(report_df)
        for node in ("Python", "Arrow", "hashpartitioning")
    )


def test_redacts_classifier_spans_and_preserves_other_text(corpus):
    redaction_cases = {
        "😀 Write to ann@mail.test, or call (212) 555-0147.": "😀 Write to [EMAIL], or call [TELEPHONE].",
        "We met Dr. Maria Exampleson at 12 Sample Street.": "We met Dr. [NAME] at [ADDRESS].",
        'password=0123abcd4567 and token = "'
        + "a1" * 20
        + '"': 'password=[SECRET] and token = "[SECRET]"',
        "SSN: 123-45-6789, born 1970-01-02": "SSN: [SSN], born [BIRTHDATE]",
        "ann [at] mail [dot] test": "[MAILBOX]",
        "Call +1 (212) 555-0147 or a10.0.0.1@mail.test": "Call [PHONE] or [EMAIL]",
        "é😀 10.0.0.1\n" * 3000: "é😀 [IP]\n" * 3000,
    }
    clean_texts = [
        "The General Public License, 2024-01-02.",
        "Order 212-555-0147 of build 0123abcd4567",
        "Red Sky Red Red",
    ]
    docs_df = corpus(
        [(1, text) for text in [*redaction_cases, *clean_texts]]
        + EDGE_CASE_DOCS
        + INVALID_ID_DOCS
    )
    redacted_df = redact_documents(docs_df, train_span_classifier(docs_df))
    assert redacted_df.columns == docs_df.columns
    expected = (
        [(1, text) for text in [*redaction_cases.values(), *clean_texts]]
        + EDGE_CASE_DOCS
        + INVALID_ID_DOCS
    )
    assert_same_rows(collect_rows(redacted_df, "doc_id", "text"), expected)


def test_redacts_full_name_at_any_position_among_capitalised_words(corpus):
    # These names are synthetic.
    redaction_cases = {
        "Contact John Smith today.": "Contact [NAME] today.",
        "We met Dr. Maria Elena Lopez.": "We met Dr. [NAME].",
        "Ask Prof Xenia Yara Exampleson now.": "Ask Prof [NAME] now.",
        "at the University John Smith taught": "at the University [NAME] taught",
        "by Dr. Xenia Exampleson City Hospital": "by Dr. [NAME] City Hospital",
        "Ab Cd " * 20_000 + "Ef John Smith": "Ab Cd " * 20_000 + "Ef [NAME]",
        "Why John Smith Wins Races": "Why [NAME] Wins Races",
    }
    clean_texts = [
        "Visit George Street",
        "New York City Hall",
        "The General Public License",
        "King George Island",
        "Bob Bob",
    ]
    docs_df = corpus(list(enumerate([*redaction_cases, *clean_texts])))
    redacted_df = redact_documents(docs_df, train_span_classifier(docs_df))
    assert collect_rows(redacted_df, "doc_id", "text") == list(
        enumerate([*redaction_cases.values(), *clean_texts])
    )


def test_label_model_recovers_accuracies_from_vote_agreement():
    accuracies, prior = (0.95, 0.8, 0.65), 0.3

    def likelihood(votes, label):
        return math.prod(
            accuracy if vote == label else 1 - accuracy
            for vote, accuracy in zip(votes, accuracies, strict=True)
        )

    counts = {
        CandidateEvidence(0, votes, ()): round(
            1e6 * (prior * likelihood(votes, 1) + (1 - prior) * likelihood(votes, -1))
        )
        for votes in product((1, -1), repeat=3)
    }
    model = LabelModel.fit(counts, labelers=3, kinds=1, steps=500)
    assert [*model.accuracies, *model.shares] == pytest.approx(
        [*accuracies, prior], abs=0.01
    )


def test_classifier_learns_features_unused_by_labelers():
    counts = {
        CandidateEvidence(0, (1, 1), (1, 0)): 500,
        CandidateEvidence(0, (-1, -1), (0, 1)): 900,
    }
    classifier = SpanClassifier.fit(
        counts, LabelModel.fit(counts, labelers=2, kinds=1), traits=2
    )
    assert classifier.trait_weights[0] > 0 > classifier.trait_weights[1]


@pytest.mark.parametrize("unvoted", [1000, 10**9])
def test_unlabeled_candidates_do_not_outweigh_positive_vote(unvoted):
    counts = {
        CandidateEvidence(0, (1,), (1, 1)): 1000,
        CandidateEvidence(0, (0,), (1, 1)): unvoted,
    }
    classifier = SpanClassifier.fit(
        counts, LabelModel.fit(counts, labelers=1, kinds=1), traits=2
    )
    margin = classifier.kind_weights[0] + sum(classifier.trait_weights)
    assert margin < 0 < margin + classifier.vote_weights[0]


def test_empty_table(corpus):
    assert find_personal_data(corpus([]), train_span_classifier(corpus([]))).isEmpty()
