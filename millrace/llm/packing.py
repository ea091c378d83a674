"""Tokenise documents and pack them into training sequences of bounded length.

Only the histogram of piece lengths is collected to the driver. The resulting packing plan is broadcast, and each piece
is assigned a slot by its rank among pieces of the same length. Each task ranks its own pieces while splitting, so
computing the global rank only requires shuffling and summing the counts per task and length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import compress, count
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm.batches import (
    as_bytes,
    to_list_array,
    sizes_to_offsets,
    map_texts,
    share,
)
from millrace.llm.expressions import WHITE_SPACE
from millrace.llm.packing_plan import PackingLayout, plan_layouts
from millrace.llm.vocabulary import SpanCache, resolve_vocabulary_file
from millrace.operators.frames import local_frame
from millrace.operators.joins import MAX_BROADCAST_KEYS
from millrace.operators.sequences import SlicedWindow, running_sum
from millrace.sources.storage import checkpoint_rows

SEQUENCE_TOKENS = 4096

# Encoding a chunk uses roughly 20 times its size in worker memory.
_CHUNK_BYTES = 2 << 20
_WHITE_SPACE_TABLE = bytes.maketrans(WHITE_SPACE.encode(), b" " * len(WHITE_SPACE))
_PUNCTUATION = b".,;:!?#$%&*)"
_CHAR_CLASS_TABLE = bytes.maketrans(
    ascii_letters.encode() + _PUNCTUATION,
    b"a" * len(ascii_letters) + b"." * len(_PUNCTUATION),
)
_PLACEMENT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, each bigint, first_sequence bigint, first_offset bigint"


class DocumentEncoder:
    """Encodes texts with a ``tokenizers`` file, omitting its template's special tokens and appending ``end_id``.

    Set ``by_word`` only for a BPE with end-of-word suffixes that drops whitespace and encodes each run of letters
    independently. Each distinct word is then encoded once and cached, which gives the same ids many times faster.
    """

    def __init__(self, path: str | Path, end_id: int, by_word: bool = False) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.by_word = by_word
        self._memo = SpanCache()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Invalid UTF-8 bytes are decoded as U+FFFD."""
        if self.by_word:
            encoded = self._memo.encode(_pretokenise(texts), self._word_ids)
        else:
            encoded = (
                self._ids([text.decode(errors="replace")]).values
                for text in as_bytes(texts)
            )
        return [np.append(ids, np.int32(self.end_id)) for ids in encoded]

    def _ids(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _word_ids(self, spans: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each span.

        Per-call overhead is comparable to encoding a word, so alphabetic words are encoded as a single text and then
        split at end-of-word tokens.
        """
        words = [span.decode(errors="replace").lstrip(" ") for span in spans]
        is_alpha = np.fromiter(map(str.isalpha, words), bool)
        alpha_ids = self._ids([" ".join(compress(words, is_alpha))]).values.to_numpy()
        sizes = np.diff(np.flatnonzero(self._ends_word[alpha_ids]), prepend=-1)
        if len(sizes) != is_alpha.sum():
            return self._ids(words)
        ids_alpha_first = pa.concat_arrays(
            [
                to_list_array(alpha_ids, sizes),
                self._ids(list(compress(words, ~is_alpha))),
            ]
        )
        return ids_alpha_first.take(np.argsort(np.argsort(~is_alpha, stable=True)))

    @cached_property
    def _ends_word(self) -> np.ndarray:
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return np.char.endswith(list(tokens), self._tokenizer.model.end_of_word_suffix)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def load_word_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    """Load the default encoder: a lower-casing BPE with end-of-word suffixes and end-of-document id 1."""
    return DocumentEncoder(
        resolve_vocabulary_file("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
        by_word=True,
    )


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Bin-pack documents into sequences of at most ``capacity`` tokens, splitting only documents that exceed it.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (token offset in the sequence, whose pieces are
    contiguous). ``with_ids`` adds the ``ids`` column required by ``assemble_sequences``.

    A null or empty text produces one piece containing only the end id. Rows with a null id and duplicate rows are
    packed normally. Pieces of equal length are assigned slots in read order. Other columns are ignored, and empty
    input produces an empty result.
    """
    pieces = checkpoint_rows(
        split_into_pieces(docs, encoder, capacity, with_ids), "pieces"
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    counts = checkpoint_rows(
        pieces.groupBy("length", "task").count().withColumn("earlier", rank_offset),
        "piece-counts",
    )
    length_stats = counts.groupBy("length").agg(F.sum("count"), F.count("*")).collect()
    layouts = plan_layouts(
        {length: n_pieces for length, n_pieces, _ in length_stats}, capacity
    )
    placements = F.broadcast(
        local_frame(
            docs.sparkSession, list(_iter_placements(layouts)), _PLACEMENT_SCHEMA
        )
    )
    # Above the broadcast limit the join shuffles the pieces, but without skew: each key covers only one task's pieces.
    if sum(n_tasks for _, _, n_tasks in length_stats) <= MAX_BROADCAST_KEYS:
        counts = F.broadcast(counts)
    ranked = pieces.join(counts, ["length", "task"]).withColumn(
        "rank", F.col("earlier") + F.col("rank_in_task")
    )
    assigned = ranked.join(placements, "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        *pieces.drop("task", "rank_in_task").columns,
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces.

    Expects the output of ``pack_documents`` with ``with_ids=True``. Null ``doc_id`` values and duplicate documents are
    preserved. Other columns are ignored, and empty input produces an empty result.
    """
    grouped = packed.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return grouped.selectExpr(
        "sequence_id",
        "flatten(parts.ids) ids",
        "parts.doc_id doc_ids",
        "parts.offset offsets",
    )


def split_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int, with_ids: bool = False
) -> DataFrame:
    """Tokenise each document and split it every ``capacity`` tokens. The encoder is broadcast.

    Each piece also records its ``task`` and its ``rank_in_task`` among that task's pieces of the same length.
    """
    # The counters are serialised with the closure, so every task attempt starts with its own empty copy.
    broadcast_encoder = share(docs.sparkSession, encoder)
    rank_counters = defaultdict(count)

    def encode_and_split(texts: pa.Array) -> list[pa.Array]:
        encoded = broadcast_encoder.value.encode(texts)
        pieces = [
            ids[start : start + capacity]
            for ids in encoded
            for start in range(0, len(ids), capacity)
        ]
        lengths = [len(ids) for ids in pieces]
        fields = {
            "length": lengths,
            "ids_crc32": [zlib.crc32(ids.astype("<u4")) for ids in pieces],
        }
        fields["rank_in_task"] = [next(rank_counters[length]) for length in lengths]
        # Otherwise Arrow retains the memory used for encoding, even while this worker is idle.
        pa.default_memory_pool().release_unused()
        if with_ids:
            fields["ids"] = to_list_array(np.concatenate(pieces), lengths)
        return [
            to_list_array(
                pa.record_batch(fields).to_struct_array(),
                [-(-len(ids) // capacity) for ids in encoded],
            )
        ]

    piece_schema = "length bigint, ids_crc32 bigint, rank_in_task bigint" + (
        ", ids array<int>" if with_ids else ""
    )
    tokenised = map_texts(
        docs,
        ["doc_id"],
        encode_and_split,
        f"pieces array<struct<{piece_schema}>>",
        _CHUNK_BYTES,
    )
    exploded = tokenised.selectExpr("doc_id", "posexplode(pieces) AS (piece, found)")
    return exploded.selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L start",
        "found.*",
        "spark_partition_id() task",
    )


def _pretokenise(texts: pa.Array) -> pa.ListArray:
    """Split each text before every ASCII whitespace character, and between an ASCII letter and punctuation."""
    joined = b" ".join([b"", *as_bytes(texts), b""]).translate(_WHITE_SPACE_TABLE)
    char_classes = np.frombuffer(joined.translate(_CHAR_CLASS_TABLE), np.uint8)
    is_boundary = char_classes == ord(" ")
    is_boundary[1:] |= (char_classes[:-1] == ord("a")) & (char_classes[1:] == ord("."))
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(joined)],
    )
    return to_list_array(
        words,
        np.diff(
            np.searchsorted(
                offsets, sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
            )
        ),
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` among pieces of the same length. Frequent lengths are ranked in parallel slices.

    The stored ``row`` number only breaks ties between identical pieces, so they can be sliced without affecting the
    result.
    """
    hashed = pieces.withColumn("mix", F.xxhash64("doc_id", "piece", "ids_crc32"))
    counted = SlicedWindow(hashed, ["length"], ["mix", "row"]).annotate(
        hashed, through=running_sum(F.lit(1))
    )
    return counted.withColumn("rank", F.col("through") - 1)


def _iter_placements(layouts: Iterable[PackingLayout]) -> Iterator[tuple[int, ...]]:
    """Yield a placement row for each run of each layout, with its rank range and starting sequence id and offset."""
    next_rank, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.runs:
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * layout.repeats, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * layout.repeats
            offset += per_sequence * length
        sequence_id += layout.repeats
