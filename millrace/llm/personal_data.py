"""Personal data (PII) detection and redaction using weak supervision.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. The first scan counts the
vote combinations across the corpus. From those counts, expectation-maximisation estimates each labeler's accuracy,
and the resulting labels train the span classifier. A second scan applies the classifier. Both scans are row-level
SQL expressions, and only the counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.expressions import bind, coalesce_to_empty, prefix_scan
from millrace.llm.label_model import CandidateEvidence, LabelModel, SpanClassifier
from millrace.llm.personal_data_kinds import (
    BASE_KINDS,
    NEGATIVE_CUES,
    KINDS,
    PREFILTERS,
    SpanKind,
)
from millrace.operators.frames import repartition_if_small

LABELERS = ("regex", "gazetteer", "context")
# Classifier features in addition to the votes, as patterns matched against the span's value.
FEATURE_PATTERNS = {
    "long": ".{16}",
    "several_words": " ",
    "has_digit": "[0-9]",
    "has_capital": r"\p{Lu}",
}

_CONTEXT_CHARS = 40
_PLACEHOLDER = r"(?i)\A(.)(?:\W?\1)*+\z|x{4}"
_CHUNK_CHARS = 512


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train on the labeler votes for every candidate in ``docs``, falling back to the priors if there are none.

    Collects one count per kind, vote combination and feature combination to the driver: 5,184 rows at most.
    """
    candidates = F.flatten(
        F.transform(
            _find_matches(F.col("text")), lambda kind_matches: kind_matches["found"]
        )
    )
    valid_candidates = (
        repartition_if_small(docs.select(coalesce_to_empty("text")))
        .select(F.inline(candidates))
        .where("valid")
    )
    count_rows = valid_candidates.groupBy("kind", "votes", "traits").count().collect()
    counts = {
        CandidateEvidence(kind, tuple(votes), tuple(features)): count
        for kind, votes, features, count in sorted(count_rows)
    }
    return SpanClassifier.fit(
        counts, LabelModel.fit(counts, len(LABELERS), len(KINDS)), len(FEATURE_PATTERNS)
    )


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for every row.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``. Offsets are zero-based and count code points.
    Valid matches of the base kinds are always included, and may overlap. The classifier adds spans of the other kinds,
    unless they are contained in another span. Spans are sorted by start, with ties broken by the order of ``KINDS``.

    Null or empty text has no spans, and text is never truncated. Null ids and duplicate rows pass through, other
    columns are ignored, and empty input produces an empty result.
    """
    spans = F.explode(F.array(_find_spans(F.col("text"), classifier))).alias("spans")
    return repartition_if_small(
        docs.select("doc_id", coalesce_to_empty("text"))
    ).select("doc_id", spans)


def redact_documents(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a tag for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one tag, named after the first. Null text, text without spans, all other columns
    and duplicate rows are preserved. Text is never truncated, and empty input produces an empty result.
    """
    text = F.col("text")
    return repartition_if_small(docs).withColumn(
        "text", F.explode(F.array(_redact_spans(text, _find_spans(text, classifier))))
    )


def _find_matches(text: Column) -> Column:
    """Return one struct per matching kind, whose ``found`` field lists its candidates in order, valid or not."""

    def match_kind(kind_index: int, kind: SpanKind, prefilter_flags: Column) -> Column:
        def build_kind_matches(values: Column) -> Column:
            def build_candidates(gaps: Column) -> Column:
                return F.transform(
                    values,
                    lambda value, i: _build_candidate(
                        kind_index, kind, value, gaps[i], gaps[i + 1]
                    ),
                )

            return F.when(
                F.size(values) > 0,
                F.struct(
                    bind(F.split(text, kind.pattern), build_candidates).alias("found")
                ),
            )

        return F.when(
            prefilter_flags[kind.screen],
            bind(
                F.regexp_extract_all(text, F.lit(kind.pattern), 0), build_kind_matches
            ),
        )

    prefilter_results = F.struct(
        *(prefilter(text).alias(name) for name, prefilter in PREFILTERS.items())
    )
    return F.array_compact(
        bind(
            prefilter_results,
            lambda flags: F.array(
                *(match_kind(*entry, flags) for entry in enumerate(KINDS))
            ),
        )
    )


def _build_candidate(
    kind_index: int,
    kind: SpanKind,
    value: Column,
    text_before: Column,
    text_after: Column,
) -> Column:
    """Build the evidence for one match. ``text_before`` and ``text_after`` extend to adjacent matches of its kind."""

    def vote(subject: Column, positive_pattern: str, negative_pattern: str) -> Column:
        positive_vote = (
            subject.rlike(positive_pattern).cast("int")
            if positive_pattern
            else F.lit(0)
        )
        return (
            F.when(subject.rlike(negative_pattern), -1).otherwise(positive_vote)
            if negative_pattern
            else positive_vote
        )

    def leading_cue_pattern(words: str) -> str:
        return (
            words
            and rf"(?iu)(?<!\p{{L}})(?:{words})(?:\W+(?:is|at|on|me|us|no|number|address)){{0,2}}\W*\z"
        )

    def trailing_cue_pattern(words: str) -> str:
        return words and rf"\A (?:{words})(?!\p{{L}})"

    context_vote = vote(
        F.right(text_before, F.lit(_CONTEXT_CHARS)),
        leading_cue_pattern(kind.cues),
        leading_cue_pattern(NEGATIVE_CUES),
    )
    if kind.sequels or kind.counter_sequels:
        trailing_vote = vote(
            F.left(text_after, F.lit(_CONTEXT_CHARS)),
            *map(trailing_cue_pattern, (kind.sequels, kind.counter_sequels)),
        )
        context_vote = F.signum(2 * context_vote + trailing_vote).cast("int")
    votes = (
        vote(value, kind.strict, _PLACEHOLDER),
        vote(value, kind.known, kind.public),
        context_vote,
    )
    return F.struct(
        F.lit(kind_index).alias("kind"),
        (kind.valid(value) if kind.valid else F.lit(True)).alias("valid"),
        F.length(value).alias("size"),
        (F.length(text_before) + F.length(value)).alias("advance"),
        F.array(*votes).alias("votes"),
        F.array(
            *(value.rlike(pattern).cast("int") for pattern in FEATURE_PATTERNS.values())
        ).alias("traits"),
    )


def _find_spans(text: Column, classifier: SpanClassifier) -> Column:
    def dot_product(values: Column, weights: Sequence[float]) -> Column:
        return sum(values[i] * weight for i, weight in enumerate(weights))

    def span_if_accepted(candidate: Column, end: Column) -> Column:
        kind = candidate["kind"]
        margin = F.lit(list(classifier.kind_weights))[kind] + dot_product(
            candidate["votes"], classifier.vote_weights
        )
        margin += dot_product(candidate["traits"], classifier.trait_weights)
        span = F.struct(
            (end - candidate["size"]).alias("start"),
            kind.alias("kind"),
            end.alias("end"),
        )
        return F.when(
            candidate["valid"] & ((kind < len(BASE_KINDS)) | (margin > 0)), span
        )

    def to_spans(kind_matches: Column) -> Column:
        candidates = kind_matches["found"]
        return F.array_compact(
            F.zip_with(
                candidates,
                F.slice(prefix_scan(candidates["advance"], add), 2, F.size(candidates)),
                span_if_accepted,
            )
        )

    def drop_if_contained(span: Column, prev_max_end: Column) -> Column:
        kind_name = F.lit([kind.name for kind in KINDS])[span["kind"]]
        named_span = F.struct(
            kind_name.alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )
        return F.when(
            (span["kind"] < len(BASE_KINDS)) | (span["end"] > prev_max_end), named_span
        )

    sorted_spans = F.sort_array(F.flatten(F.transform(_find_matches(text), to_spans)))
    return F.array_compact(
        bind(
            sorted_spans,
            lambda spans: F.zip_with(
                spans, _running_max_ends(spans), drop_if_contained
            ),
        )
    )


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the preceding spans, for each span and for the end of the text."""
    return prefix_scan(spans["end"], F.greatest)


def _redact_spans(text: Column, detected_spans: Column) -> Column:
    """Replace spans with tags. Seeking to an offset in UTF-8 takes a linear scan, so the text is chunked first."""

    def redact(spans: Column, chunks: Column) -> Column:
        def render_segment(span: Column, prev_max_end: Column) -> Column:
            end = F.coalesce(span["start"], F.length(text))
            chunk_indices = F.sequence(
                (prev_max_end / _CHUNK_CHARS).cast("int"),
                (end / _CHUNK_CHARS).cast("int"),
            )
            chunk_text = F.array_join(
                F.transform(chunk_indices, lambda i: F.get(chunks, i)), ""
            )
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                end >= prev_max_end,
                F.concat_ws(
                    "",
                    chunk_text.substr(
                        prev_max_end % _CHUNK_CHARS + 1, end - prev_max_end
                    ),
                    tag,
                ),
            )

        return F.array_join(
            F.zip_with(spans, _running_max_ends(spans), render_segment), ""
        )

    text_chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return bind(
        detected_spans,
        lambda spans: F.when(
            F.size(spans) > 0, bind(text_chunks, lambda chunks: redact(spans, chunks))
        ).otherwise(text),
    )
