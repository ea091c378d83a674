"""Document scoring with two language models trained on the corpus: a word unigram model and a byte context tree.

One scan counts words and byte n-grams, and a second sums their log probabilities per document. The most frequent
entries of each table are broadcast. The rest are looked up with a join, which has no hot keys because each is rarer
than every broadcast key. As a result, the models scale with the corpus without pruning, and texts are not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    map_texts,
    sum_segments,
    chunk_text_batches,
)
from millrace.llm.context_tree import byte_log_probabilities
from millrace.llm.expressions import coalesce_to_empty
from millrace.operators.frames import repartition_if_small
from millrace.sources.storage import checkpoint_rows

CONTEXT_BYTES = 3
MAX_BROADCAST_ENTRIES = 200_000

_CHUNK_BYTES = 2 << 20
_MAX_PENDING_COUNTS = 600_000
_PARTIAL_SCORE_SCHEMA = (
    "n_{0}s bigint, known_{0}s bigint, {0}_score double, rare_{0}s array<{1}>"
)


def score_documents(
    docs: DataFrame,
    is_train: Column,
    depth: int = CONTEXT_BYTES,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Train on the rows where ``is_train`` is true, then score every row.

    Tokens are a text's ASCII-lower-cased words plus an end token. The result has ``doc_id``; ``held_out``;
    ``n_tokens``; ``n_known``, the tokens seen in training; ``train_tokens``; ``base_score``, the unigram log10
    probability with add-0.5 smoothing; ``score``, the log10 probability under context-tree weighting over ``depth``
    bytes, encoding a space after each word and a newline for the end token; and ``bits_per_byte``.

    Null, empty and blank texts contain only the end token, and texts are never truncated. Rows where ``is_train`` is
    null are held out. Null ids and duplicate rows are counted and scored like any other row. Other columns are
    ignored, and empty input returns an empty result.
    """
    texts = docs.select(
        "doc_id",
        (~F.coalesce(is_train, F.lit(False))).alias("held_out"),
        coalesce_to_empty("text"),
    )
    counts = checkpoint_rows(_count_words_and_ngrams(texts, depth), "counts")
    words, ngrams = (
        counts.where(f"{kind} IS NOT NULL").selectExpr(
            f"{kind} AS key", "count", "seen"
        )
        for kind in ("word", "gram")
    )
    train_tokens, vocab_size = words.agg(
        F.expr("coalesce(sum(count), 0)"), F.expr("count_if(count > 0)")
    ).first()
    words = words.withColumn(
        "log10_p",
        F.log10((F.col("count") + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))),
    )
    ngrams = checkpoint_rows(
        ngrams.join(byte_log_probabilities(ngrams, depth), "key"), "grams"
    )
    common_words, common_ngrams = (
        _broadcast_most_frequent(table, max_broadcast_entries)
        for table in (words, ngrams)
    )

    def compute_partial_scores(chunk: pa.Array) -> list:
        tokens = _tokenise(chunk)
        word_results = _score_common_keys(
            tokens.flatten(), tokens.value_lengths().to_numpy(), common_words.value
        )
        return word_results + _score_common_keys(
            *_extract_byte_ngrams(tokens, depth), common_ngrams.value
        )

    schema = f"{_PARTIAL_SCORE_SCHEMA.format('word', 'binary')}, {_PARTIAL_SCORE_SCHEMA.format('gram', 'bigint')}"
    partial_scores = map_texts(
        texts, ["doc_id", "held_out"], compute_partial_scores, schema, _CHUNK_BYTES
    )
    partial_scores = checkpoint_rows(
        partial_scores.withColumn("row", F.monotonically_increasing_id()), "sums"
    )
    with_rare_words = partial_scores.join(
        _score_rare_keys(partial_scores, words, "word"), "row", "left"
    )
    return with_rare_words.join(
        _score_rare_keys(partial_scores, ngrams, "gram"), "row", "left"
    ).selectExpr(
        "doc_id",
        "held_out",
        "n_words AS n_tokens",
        "known_words + coalesce(word.known, 0) AS n_known",
        f"{train_tokens}L AS train_tokens",
        "word_score + coalesce(word.score, 0) AS base_score",
        "gram_score + coalesce(gram.score, 0) AS score",
        f"-(gram_score + coalesce(gram.score, 0)) / {math.log10(2)}D / n_grams AS bits_per_byte",
    )


def _tokenise(texts: pa.Array) -> pa.ListArray:
    """Split each text into lower-cased words, followed by an empty end-of-text token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded)).cast(
        pa.list_(pa.binary())
    )


def _extract_byte_ngrams(
    tokens: pa.ListArray, depth: int
) -> tuple[pa.Array, np.ndarray]:
    """Return a key packing each byte with its context (zero-padded at the start of a text), and each text's byte count."""
    encoded = pc.binary_join_element_wise(pc.binary_join(tokens, b" "), b"", b"\n")
    sizes = pc.binary_length(encoded).to_numpy()
    padded = b"".join([bytes(depth), *encoded.to_pylist(), bytes(8)])
    keys = np.ndarray(sizes.sum(), "<i8", padded, strides=1) & (1 << 8 * depth + 8) - 1
    for pos in range(depth):
        keys[sizes_to_offsets(sizes)[:-1][sizes > pos] + pos] &= -1 << 8 * (depth - pos)
    return pa.array(keys), sizes


def _count_words_and_ngrams(texts: DataFrame, depth: int) -> DataFrame:
    """Count each ``word`` and ``gram`` in the training rows (``count``) and in all rows (``seen``)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[str, list[pa.Table]] = {"word": [], "gram": []}
        for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
            for held_out in (False, True):
                tokens = _tokenise(
                    chunk["text"].filter(pc.equal(chunk["held_out"], held_out))
                )
                for kind, keys in (
                    ("word", tokens.flatten()),
                    ("gram", _extract_byte_ngrams(tokens, depth)[0]),
                ):
                    distinct_keys, counts = pc.value_counts(keys).flatten()
                    train_counts = pc.multiply(counts, 0 if held_out else 1)
                    pending[kind].append(
                        pa.table(
                            {kind: distinct_keys, "count": train_counts, "seen": counts}
                        )
                    )
            for kind, tables in pending.items():
                if sum(map(len, tables)) > _MAX_PENDING_COUNTS:
                    yield from _merge_counts(tables, kind)
                    tables.clear()
        for kind, tables in pending.items():
            yield from _merge_counts(tables, kind) if tables else ()

    partial_counts = repartition_if_small(texts.drop("doc_id")).mapInArrow(
        count_partition, "word binary, gram bigint, count bigint, seen bigint"
    )
    return partial_counts.groupBy("word", "gram").agg(
        F.sum("count").alias("count"), F.sum("seen").alias("seen")
    )


def _merge_counts(tables: list[pa.Table], kind: str) -> list[pa.RecordBatch]:
    totals = (
        pa.concat_tables(tables)
        .group_by(kind, use_threads=False)
        .aggregate([("count", "sum"), ("seen", "sum")])
    )
    keys = {
        "word": pa.nulls(len(totals), pa.binary()),
        "gram": pa.nulls(len(totals), pa.int64()),
        kind: totals[kind],
    }
    return pa.table(
        {**keys, "count": totals["count_sum"], "seen": totals["seen_sum"]}
    ).to_batches(50_000)


def _broadcast_most_frequent(table: DataFrame, limit: int) -> Broadcast[pa.Table]:
    """Broadcast the most frequent entries, using the lowest power-of-two cutoff that selects at most ``limit``.

    Long words count as one extra entry per 32 bytes, so the limit also bounds the broadcast size.
    """
    weighted_count = F.expr("sum(1 + octet_length(string(key)) div 32)")
    histogram = (
        table.groupBy(F.length(F.bin("seen")).alias("bits"))
        .agg(weighted_count)
        .collect()
    )
    min_bits = next(
        bits
        for bits in range(1, 65)
        if sum(size for bucket, size in histogram if bucket >= bits) <= limit
    )
    common = table.where(F.length(F.bin("seen")) >= min_bits).selectExpr(
        "key", "count > 0 AS known", "log10_p"
    )
    return table.sparkSession.sparkContext.broadcast(common.toArrow().combine_chunks())


def _score_common_keys(keys: pa.Array, sizes: np.ndarray, lookup: pa.Table) -> list:
    """Return each text's key count, the known count and total score of its keys in ``lookup``, and its remaining keys."""
    indices = pc.index_in(keys, lookup["key"]).fill_null(len(lookup)).to_numpy()
    num_known, scores = (
        sum_segments(np.append(lookup[name].to_numpy(), False)[indices], sizes)
        for name in ("known", "log10_p")
    )
    rare_positions = np.flatnonzero(indices == len(lookup))
    return [
        sizes,
        num_known,
        scores,
        to_list_array(
            keys.take(rare_positions),
            np.diff(np.searchsorted(rare_positions, sizes_to_offsets(sizes))),
        ),
    ]


def _score_rare_keys(
    partial_scores: DataFrame, lookup: DataFrame, kind: str
) -> DataFrame:
    matched = partial_scores.selectExpr("row", f"explode(rare_{kind}s) AS key").join(
        lookup, "key"
    )
    return matched.groupBy("row").agg(
        F.expr(f"struct(count_if(count > 0) AS known, sum(log10_p) AS score) AS {kind}")
    )
