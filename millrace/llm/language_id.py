"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language's frequent n-grams form a Bloom filter. All filters use the same hash functions and are stored
transposed, one bit per language in each slot, so probing an n-gram returns a bitmask of all languages that contain it
(Jacob and Gokhale, 2007). A text's score for a language is the population count of that language's bit over its
n-grams, minus the expected number of false positives.

Training counts the n-grams of all labelled texts, pre-aggregating in each task before the shuffle. Only the
fixed-size filters are collected and broadcast.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    as_bytes,
    sizes_to_offsets,
    map_texts,
    sum_segments,
    share,
    chunk_text_batches,
)
from millrace.llm.expressions import coalesce_to_empty
from millrace.operators.frames import local_frame, repartition_if_small
from millrace.sources.storage import checkpoint_rows

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
# Minimum relative frequency for an n-gram to enter a language's filter. This caps each filter at 50,000 n-grams.
MIN_NGRAM_FREQUENCY = 2e-5
SLOT_BITS, PROBES = 19, 3
MAX_FILTER_BYTES = 128 << 20

_CHUNK_BYTES = 1 << 18
_MAX_PENDING_COUNTS = 1 << 20
_SPACE = ord(" ")
# The odd number nearest to 2**64 divided by the golden ratio, as in multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit ``i % 8`` of ``slices[i // 8, slot]`` stores that slot for ``languages[i]``."""

    languages: Sequence[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray
    orders: Sequence[int]

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return each text's highest-coverage language, its coverage, and its margin over the runner-up."""
        code_points, offsets = _extract_code_points(texts)
        # Pad with two zero columns in case there are fewer than two languages.
        scores = np.pad(self.coverage(code_points, offsets), ((0, 0), (0, 2)))
        second_best, best = np.sort(scores)[:, -2:].T
        predictions = np.where(
            np.diff(offsets) > 1, scores.argmax(axis=1), len(self.languages)
        )
        names = [*self.languages, UNDETERMINED]
        return [names[index] for index in predictions], best, best - second_best

    def coverage(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's n-grams in each language's filter, corrected for false positives."""
        hits = np.zeros((len(offsets) - 1, len(self.languages)))
        ngram_counts = np.zeros(len(offsets) - 1)
        for hashes, starts, ends in _hash_ngrams(code_points, offsets, self.orders):
            slots = _hashes_to_slots(hashes, self.slices.shape[1].bit_length() - 1)
            for slice_index, filter_slice in enumerate(self.slices):
                masks = np.bitwise_and.reduce(
                    [filter_slice.take(probe) for probe in slots]
                )
                for bit, language_hits in enumerate(
                    hits.T[8 * slice_index : 8 * slice_index + 8]
                ):
                    language_hits += _population_counts(
                        masks & (1 << bit), starts, ends
                    )
            ngram_counts += ends - starts
        hit_rates = hits / np.maximum(ngram_counts, 1)[:, None]
        fp_rates = self.false_positive_rates
        return np.clip(
            (hit_rates - fp_rates) / np.maximum(1 - fp_rates, np.finfo(float).eps), 0, 1
        )


def train_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = NGRAM_ORDERS,
    min_share: float = MIN_NGRAM_FREQUENCY,
    slot_bits: int = SLOT_BITS,
) -> LanguageFilters:
    """Train one Bloom filter of ``2 ** slot_bits`` bits per ``lang`` value on the full text of every labelled row.

    Rows with a null language are skipped, and duplicate rows are counted each time. Languages are ordered by document
    count descending, then by name. Raises ``ValueError`` if the filters would exceed ``MAX_FILTER_BYTES``, which with
    the defaults means more than 2,048 languages. Empty input produces filters with no languages.
    """
    if slot_bits * PROBES > 63:
        raise ValueError(f"a hash has no room for {PROBES} probes of {slot_bits} bits")
    labelled = docs.select(
        F.col("lang").cast("string"), coalesce_to_empty("text")
    ).where("lang IS NOT NULL")
    max_languages = 8 * MAX_FILTER_BYTES >> slot_bits
    languages = [
        row.lang
        for row in labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages + 1)
    ]
    if len(languages) > max_languages:
        raise ValueError(
            f"filters of {slot_bits} slot bits hold {max_languages} languages at most"
        )
    slices = np.zeros((-(-len(languages) // 8), 1 << slot_bits), np.uint8)
    if languages:
        lang_ids = local_frame(
            docs.sparkSession, list(enumerate(languages)), "language int, lang string"
        )
        counts = _count_ngrams(
            repartition_if_small(labelled)
            .join(F.broadcast(lang_ids), "lang")
            .drop("lang"),
            orders,
        )
        masks = _build_filter_masks(
            checkpoint_rows(counts, "gram-counts"), min_share, slot_bits
        ).toArrow()
        slices[masks["slice"].to_numpy(), masks["slot"].to_numpy()] = masks[
            "mask"
        ].to_numpy()
    fill_ratios = [
        np.mean(slices[index // 8] >> index % 8 & 1) for index in range(len(languages))
    ]
    return LanguageFilters(
        languages, slices, np.array(fill_ratios) ** PROBES, tuple(orders)
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred``, ``score`` and ``margin``.

    The score is the fraction of the text's n-grams in that language's filter, from 0 to 1, and the margin is its lead
    over the runner-up. Ties go to the language listed first. Only the text is used, and it is never truncated.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if there are no trained languages.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.
    """
    broadcast = share(docs.sparkSession, filters)
    schema = "lang_pred string, score double, margin double"
    return map_texts(
        docs,
        ["doc_id"],
        lambda texts: broadcast.value.identify(texts),
        schema,
        _CHUNK_BYTES,
    )


def _count_ngrams(texts: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Count occurrences per ``language`` and ``gram``, pre-aggregating in each task with a bounded buffer."""

    def merge_counts(pending: dict[int, list]) -> Iterator[pa.RecordBatch]:
        for language, parts in pending.items():
            hashes, counts = map(np.concatenate, zip(*parts, strict=True))
            ngrams, inverse = np.unique(hashes.view(np.int64), return_inverse=True)
            totals = np.bincount(inverse, counts).astype(np.int64)
            yield pa.record_batch(
                {
                    "language": np.full(len(ngrams), language),
                    "gram": ngrams,
                    "count": totals,
                }
            )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, num_pending = defaultdict(list), 0
        for batch in batches:
            languages = batch["language"].to_numpy()
            for language in np.unique(languages):
                for chunk in chunk_text_batches([batch.filter(languages == language)]):
                    for hashes, starts, ends in _hash_ngrams(
                        *_extract_code_points(chunk["text"]), orders
                    ):
                        in_bounds = np.arange(len(hashes)) < np.repeat(
                            ends, np.diff(starts, append=len(hashes))
                        )
                        pending[language].append(
                            np.unique(hashes[in_bounds], return_counts=True)
                        )
                        num_pending += len(pending[language][-1][0])
                    if num_pending > _MAX_PENDING_COUNTS:
                        yield from merge_counts(pending)
                        pending, num_pending = defaultdict(list), 0
        yield from merge_counts(pending)

    partial_counts = texts.mapInArrow(
        count_partition, "language int, gram bigint, count bigint"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))


def _build_filter_masks(
    counts: DataFrame, min_share: float, slot_bits: int
) -> DataFrame:
    """Return the filters' non-zero bytes as rows of ``slice``, ``slot`` and ``mask``."""
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    frequent = counts.join(F.broadcast(totals), "language").where(
        F.col("count") >= F.col("total") * min_share
    )
    probes = (
        F.shiftright("gram", probe * slot_bits).bitwiseAND((1 << slot_bits) - 1)
        for probe in range(PROBES)
    )
    slots = frequent.select("language", F.explode(F.array(*probes)).alias("slot"))
    return slots.groupBy(F.expr("language div 8 slice"), "slot").agg(
        F.expr("bit_or(shiftleft(1, language % 8)) mask")
    )


def _hashes_to_slots(hashes: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    """Extract slot indices from the low-order bit fields of each hash, matching ``_build_filter_masks``."""
    return [
        hashes.view(np.int64) >> probe * slot_bits & (1 << slot_bits) - 1
        for probe in range(PROBES)
    ]


def _extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts' lower-cased words, with one space around each word, and the text offsets.

    A word is a run of letters and combining marks. A text without letters becomes a single space.
    """
    padded = [f" {text.decode(errors='replace')} " for text in as_bytes(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    sizes = np.array(list(map(len, padded)))
    distinct = np.flatnonzero(np.bincount(code_points))
    lowercase_map = np.full(distinct[-1] + 1, _SPACE, np.uint32)
    is_letter = np.zeros(distinct[-1] + 1, bool)
    for code_point in distinct.tolist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            lowercase_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    normalised = lowercase_map.take(code_points)
    normalised[
        np.repeat(sum_segments(is_letter.take(code_points), sizes) == 0, sizes)
    ] = _SPACE
    keep_mask = (normalised != _SPACE) | (np.roll(normalised, 1) != _SPACE)
    keep_mask[sizes_to_offsets(sizes)[:-1]] = True
    return normalised[keep_mask], sizes_to_offsets(sum_segments(keep_mask, sizes))


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each order, yield the n-gram hash at every position and each text's range of valid start positions."""
    padded = np.pad(code_points, (0, max(orders)))
    hashes = np.zeros(len(code_points), np.uint64)
    for order in range(1, max(orders) + 1):
        hashes = (hashes + padded[order - 1 :][: len(code_points)]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        if order in orders:
            yield hashes, offsets[:-1], np.maximum(
                offsets[:-1], offsets[1:] - order + 1
            )


def _population_counts(
    bits: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the non-zero ``bits`` in each range, one 64-bit word at a time."""
    packed = np.packbits(bits, bitorder="little")
    words = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
    prefix_counts = sizes_to_offsets(np.bitwise_count(words))

    def count_bits_before(positions: np.ndarray) -> np.ndarray:
        low_bits = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return prefix_counts[positions >> 6] + np.bitwise_count(
            words[positions >> 6] & low_bits
        )

    return count_bits_before(ends) - count_bits_before(starts)
