"""Detect and collapse periodic repetition in text, as produced by faulty generators and scrapers.

A run is a maximal span of words that repeats with some smallest period. One of its periods is the longest Lyndon word
starting at that position, under the word ordering or its reverse (Bannai et al., 2017). Each position therefore gives
two candidates, which are extended forwards and backwards using the suffix trees of the text and its reversal.

Each document is processed independently in the task that scans it, so no shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    map_texts,
    sum_segments,
)
from millrace.llm.suffix_trees import RangeMinimumTable, SuffixForest

MIN_LENGTH, MIN_REPEATS = 6, 4

# Small enough for a chunk's lookup tables to fit in the CPU cache.
_CHUNK_BYTES = 1 << 17
_RESULT_SCHEMA = "n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"


def collapse_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_words``, its ``runs`` and its ``collapsed`` text.

    Runs have at least ``min_length`` words and ``min_repeats`` periods. Each has a ``start`` (zero-based word offset),
    ``length`` and ``period``. Runs may overlap and are sorted by start, then period. The collapsed text drops every
    word of a run after its first period and joins the remaining words with single spaces.

    A null or empty text has no runs and collapses to an empty string. Texts are never truncated and use about 1 KB of
    memory per word. Rows with a null id and duplicate rows each produce a row. Other columns are ignored, and empty
    input produces an empty result.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least two periods")

    def collapse_batch(texts: pa.Array) -> list:
        words, sizes = _split_words(texts)
        codes = words.dictionary_encode().indices.to_numpy()
        text_index, start, length, period = find_runs(
            codes, sizes, min_length, min_repeats
        )
        runs = pa.record_batch(
            {"start": start, "length": length, "period": period}
        ).to_struct_array()
        run_offsets = sizes_to_offsets(sizes)[text_index] + start
        start_counts, end_counts = (
            np.bincount(run_offsets + shift, minlength=len(words) + 1)
            for shift in (period, length)
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        collapsed = pc.binary_join(
            to_list_array(words.filter(keep_mask), sum_segments(keep_mask, sizes)), " "
        )
        return [
            sizes,
            to_list_array(runs, np.bincount(text_index, minlength=len(sizes))),
            collapsed,
        ]

    return map_texts(docs, ["doc_id"], collapse_batch, _RESULT_SCHEMA, _CHUNK_BYTES)


def summarise_runs(collapsed_docs: DataFrame) -> DataFrame:
    """Summarise each ``collapse_runs`` row as ``n_runs``, the most repetitive run, and digests of the runs and text.

    The most repetitive run has the highest ratio of length to period, reported in thousandths as ``exponent_milli``.
    Ties go to the first run.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    run_lines = F.transform(
        "runs",
        lambda run: F.concat(
            F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")
        ),
    )
    return collapsed_docs.withColumn(
        "top", F.aggregate("runs", F.get("runs", 0), pick_more_repetitive)
    ).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period AS exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def find_runs(
    codes: np.ndarray, sizes: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return the text index, start, length and period of every run, sorted by text, start and period.

    ``codes`` holds the concatenated non-negative codes of all texts, and ``sizes`` the length of each text.
    """
    offsets = sizes_to_offsets(sizes + 1)
    symbols = np.insert(codes + 1, np.cumsum(sizes), 0)
    forward_forest = SuffixForest(symbols, offsets)
    # The prefix that ends before position i starts at position ``last - i`` in the reversed text.
    last = len(symbols) - 1
    backward_forest = SuffixForest(
        np.append(symbols[:last][::-1], 0), sizes_to_offsets(sizes[::-1] + 1)
    )

    positions = np.flatnonzero(symbols)
    text_indices = np.repeat(np.arange(len(sizes)), sizes)
    runs_by_ordering = []
    for ranks in (forward_forest.ranks, -forward_forest.ranks):
        # The longest Lyndon word at a position ends where the next smaller suffix begins.
        ends = RangeMinimumTable(
            np.append(ranks, ranks.min() - 1), int(sizes.max()) + 1
        ).next_smaller(positions)
        in_bounds = ends < offsets[text_indices + 1]
        text_index, root, end = (
            text_indices[in_bounds],
            positions[in_bounds],
            ends[in_bounds],
        )
        period, left_extension = end - root, backward_forest.common_extension(
            last - root, last - end
        )
        length = left_extension + period + forward_forest.common_extension(root, end)
        # Every period of a run contains a Lyndon root. Keep only the first so that each run is reported once.
        is_run = (left_extension < period) & (
            length >= np.maximum(min_length, min_repeats * period)
        )
        runs_by_ordering.append(
            [
                column[is_run]
                for column in (
                    text_index,
                    root - left_extension - offsets[text_index],
                    length,
                    period,
                )
            ]
        )
    runs = np.concatenate(runs_by_ordering, axis=1)
    return runs[:, np.lexsort(runs[[3, 1, 0]])]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the word count of each text."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    return parts.flatten().filter(is_word), sum_segments(
        is_word, parts.value_lengths().to_numpy()
    )
