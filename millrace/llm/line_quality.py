"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

Each line is represented by its own shape features and those of the adjacent lines. A document's score is the
length-weighted mean of its lines' probabilities of being good.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain
from operator import eq
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    as_bytes,
    to_list_array,
    sizes_to_offsets,
    map_texts,
    sum_segments,
)
from millrace.llm.chain_crf import ChainCrf
from millrace.operators.frames import local_frame
from millrace.sources.storage import checkpoint_rows

MAX_TRAINING_DOCUMENTS = 6_000
MAX_TRAINING_LINES = 100_000

# Each character class contributes one feature, based on the fraction of the line it makes up.
_CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    " \t",
    ".",
    ",;:",
    "!?",
    "|<>",
    "#*$%&@^~=_{}[]\\",
)
_CLASS_OF_BYTE = bytes(
    next(
        (i for i, members in enumerate(_CHARACTER_CLASSES) if chr(byte) in members), 255
    )
    for byte in range(256)
)
_NUM_SHAPE_FEATURES = len(_CHARACTER_CLASSES) + 6


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> ChainCrf:
    """Train the CRF on ``labels``: ``doc_id`` and a ``label`` of 1 (good) or 0 (bad). Other labels are ignored.

    Training uses a sample, selected by id hash, of at most ``max_documents`` complete documents and ``max_lines``
    lines in total. Lines inherit their document's label. Each training sequence concatenates two documents, so the
    model also sees quality transitions within a text. If there are no valid labels, every line scores 0.5.
    """
    valid_labels = labels.where("label IN (0, 1)").selectExpr(
        "doc_id", "int(label)", "xxhash64(doc_id) AS draw"
    )
    sampled_labels = F.broadcast(
        valid_labels.orderBy("draw", "label").limit(max_documents)
    )

    def extract_features(texts: pa.Array) -> list:
        features, _, line_counts = _extract_line_features(texts)
        return [
            line_counts,
            to_list_array(features.ravel(), line_counts * _NUM_SHAPE_FEATURES),
        ]

    sample = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    doc_features = map_texts(
        sample, ["draw", "label"], extract_features, "lines int, shapes array<double>"
    )
    doc_features = checkpoint_rows(
        doc_features.withColumn("row", F.monotonically_increasing_id()), "sample"
    )
    sort_keys = ["draw", "label", "lines"]
    selected_ids = []
    for row_id, num_lines in (
        doc_features.orderBy(*sort_keys)
        .limit(max_documents)
        .select("row", "lines")
        .collect()
    ):
        if 0 < num_lines <= max_lines:
            selected_ids.append(row_id)
            max_lines -= num_lines
    selected_rows = F.broadcast(
        local_frame(
            docs.sparkSession, [(row_id,) for row_id in selected_ids], "row bigint"
        )
    )
    table = (
        doc_features.join(selected_rows, "row")
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_keys])
    )
    line_counts = table["lines"].to_numpy()
    features = (
        table["shapes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_SHAPE_FEATURES)
    )
    chain_lengths = np.bincount(np.arange(len(line_counts)) // 2, line_counts).astype(
        int
    )
    return ChainCrf.fit(
        _add_neighbour_features(features, chain_lengths),
        np.repeat(table["label"].to_numpy(), line_counts),
        chain_lengths,
    )


def score_quality(
    docs: DataFrame, model: ChainCrf, with_lines: bool = False
) -> DataFrame:
    """Return ``doc_id`` and a quality ``score`` from 0 to 1 for every row, computed from its text in one scan.

    If ``with_lines`` is set, ``line_scores`` holds each non-blank line's probability of being good. Null, empty and
    blank texts score 0, and texts are never truncated. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input returns an empty result.
    """

    def score_batch(texts: pa.Array) -> list:
        features, lengths, line_counts = _extract_line_features(texts)
        line_scores = model.marginals(
            _add_neighbour_features(features, line_counts), line_counts
        )
        scores = np.minimum(
            sum_segments(line_scores * lengths, line_counts)
            / np.maximum(sum_segments(lengths, line_counts), 1),
            1,
        )
        return (
            [scores, to_list_array(line_scores, line_counts)]
            if with_lines
            else [scores]
        )

    return map_texts(
        docs,
        ["doc_id"],
        score_batch,
        "score double" + (", line_scores array<double>" if with_lines else ""),
    )


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a feature row for each non-blank line, the line lengths in bytes, and the line count of each text."""
    lines_by_text = [
        list(filter(None, map(bytes.strip, text.split(b"\n"))))
        for text in as_bytes(texts)
    ]
    lines = list(chain.from_iterable(lines_by_text))
    lengths = np.fromiter(map(len, lines), np.int64)
    classes = np.frombuffer(b"".join(lines).translate(_CLASS_OF_BYTE), np.uint8)
    offsets = sizes_to_offsets(lengths)
    counts = [
        np.diff(np.searchsorted(np.flatnonzero(classes == i), offsets))
        for i in range(len(_CHARACTER_CLASSES))
    ]
    num_words, num_distinct, num_adjacent_repeats = (
        np.array([_count_words(line.split()) for line in lines]).reshape(-1, 3).T
    )
    features = [
        # The square root spreads out small ratios, which carry most of the signal.
        *(3 * np.sqrt(count / lengths) for count in counts),
        3 * (1 - num_distinct / num_words),
        3 * num_adjacent_repeats / num_words,
        np.log(lengths / 100) / 2,
        np.log(lengths / num_words / 6),
        [line.endswith((b".", b"?", b"!", b'"')) for line in lines],
        [
            count > 1
            for text_lines in lines_by_text
            for count in map(Counter(text_lines).get, text_lines)
        ],
    ]
    return (
        np.column_stack(features),
        lengths,
        np.fromiter(map(len, lines_by_text), np.int32),
    )


def _count_words(words: list[bytes]) -> tuple[int, int, int]:
    return len(words), len(set(words)), sum(map(eq, words, words[1:]))


def _add_neighbour_features(
    features: np.ndarray, line_counts: np.ndarray
) -> np.ndarray:
    """Return a bias term, the line's features, and deltas to the previous and next lines (zero at text boundaries)."""
    offsets = sizes_to_offsets(line_counts)
    indices = np.arange(len(features))
    previous = features[np.maximum(indices - 1, np.repeat(offsets[:-1], line_counts))]
    following = features[
        np.minimum(indices + 1, np.repeat(offsets[1:] - 1, line_counts))
    ]
    return np.column_stack(
        [np.ones(len(features)), features, previous - features, following - features]
    )
