"""Byte-level BPE encoding and decoding with a SentencePiece model built directly from a rank file.

Each byte is mapped to one character, each token becomes a piece whose score is its negative rank, and normalisation
is disabled. SentencePiece then merges the highest-scoring pair first, leftmost on ties, which matches the merge order
of rank-based encoders. No training is involved.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import struct
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import as_bytes, to_list_array, map_texts, share
from millrace.llm.vocabulary import CHUNK_BYTES, SpanCache

# Pre-tokenisation regex used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to the character U+0100 + b. None of these characters has special meaning in SentencePiece.
_BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2


class ByteBpe:
    """A byte-level BPE tokeniser holding a serialised model and its split pattern. Workers load the model lazily."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN) -> None:
        """Build the model from ``tokens``, which must be in rank order and include all 256 single-byte tokens."""
        if not {bytes([byte]) for byte in range(256)} <= set(tokens):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self.model = serialise_model(tokens)
        self.pattern = pattern

    @classmethod
    def from_rank_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a file with one base64 token and its rank per line. Ranks must be contiguous and start at 0."""
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        tokens = {
            int(rank): base64.b64decode(token) for token, rank in filter(None, entries)
        }
        if sorted(tokens) != list(range(len(tokens))):
            raise ValueError(f"the ranks in {path} do not run from 0 without gaps")
        return cls([tokens[rank] for rank in range(len(tokens))], pattern)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text as token IDs. Invalid UTF-8 bytes are replaced with U+FFFD."""
        split = regex.compile(self.pattern).findall
        pre_tokens = [
            pa.array(split(text.decode(errors="replace")), pa.string())
            for text in as_bytes(texts)
        ]
        pre_token_lists = to_list_array(
            pa.concat_arrays(pre_tokens), [len(matches) for matches in pre_tokens]
        )
        return self._memo.encode(pre_token_lists, self._encode_pre_tokens)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes. The result is null if the list or any of its IDs is null."""
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        decoded = pc.binary_join(
            to_list_array(self._token_bytes.take(ids.flatten()), sizes), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def __getstate__(self) -> dict:
        return {"model": self.model, "pattern": self.pattern}

    def _encode_pre_tokens(self, pre_tokens: list[bytes]) -> pa.ListArray:
        words = [_token_to_piece(pre_token) for pre_token in pre_tokens]
        encoded = self._processor.encode(words, num_threads=1)
        vocab = self._piece_ids
        # A pre-token that is in the vocabulary maps to a single ID, even if no merge sequence would produce it.
        return pa.array(
            [
                [vocab[word]] if word in vocab else ids
                for word, ids in zip(words, encoded, strict=True)
            ]
        )

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        return {
            self._processor.id_to_piece(rank): rank
            for rank in range(self._processor.unk_id())
        }

    @cached_property
    def _token_bytes(self) -> pa.Array:
        return pa.array(
            [bytes(map(_BYTE_ALPHABET.index, piece)) for piece in self._piece_ids],
            pa.binary(),
        )

    @cached_property
    def _memo(self) -> SpanCache:
        return SpanCache()


def encode_documents(docs: DataFrame, codec: ByteBpe) -> DataFrame:
    """Tokenise documents in a single scan, returning ``doc_id`` and the token ``ids`` for each row.

    The model is broadcast, and its size is proportional to the vocabulary. Null or empty texts produce no tokens,
    long texts are never truncated, and special tokens are treated as ordinary text. Null document IDs and duplicate
    rows are preserved, other columns are ignored, and an empty input produces an empty result.
    """
    broadcast_codec = share(docs.sparkSession, codec)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [_to_id_lists(broadcast_codec.value.encode(texts))]

    return map_texts(docs, ["doc_id"], encode_batch, "ids array<int>", CHUNK_BYTES)


def decode_documents(encoded_docs: DataFrame, codec: ByteBpe) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``decoded`` bytes. Fails on out-of-vocabulary IDs."""
    broadcast_codec = share(encoded_docs.sparkSession, codec)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    return encoded_docs.select("doc_id", decode("ids").alias("decoded"))


def round_trip_digests(docs: DataFrame, codec: ByteBpe) -> DataFrame:
    """Encode and decode each row in the same task and hash the results.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``. Token IDs are hashed as little-endian
    32-bit integers. Edge cases are handled as in ``encode_documents``.
    """
    broadcast_codec = share(docs.sparkSession, codec)

    def compute_digests(texts: pa.Array) -> list[list]:
        encoded = broadcast_codec.value.encode(texts)
        decoded = broadcast_codec.value.decode(_to_id_lists(encoded)).to_pylist()
        return [
            [len(ids) for ids in encoded],
            [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in encoded],
            [hashlib.sha256(text).hexdigest() for text in decoded],
        ]

    result_ddl = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, ["doc_id"], compute_digests, result_ddl, CHUNK_BYTES)


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise ``tokens`` as a SentencePiece ``ModelProto`` protobuf. Each piece's ID is its token's rank."""
    pieces = [
        (_token_to_piece(token), -rank, _NORMAL_PIECE)
        for rank, token in enumerate(tokens)
    ]
    pieces.append(("<unk>", 0, _UNKNOWN_PIECE))
    piece_protos = (
        _encode_field(1, text.encode())
        + _encode_field(2, float(score))
        + _encode_field(3, piece_type)
        for text, score, piece_type in pieces
    )
    trainer_spec = _encode_field(3, _BPE_MODEL) + _encode_field(4, len(pieces))
    # Disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normaliser_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, False)
        + _encode_field(4, False)
        + _encode_field(5, False)
    )
    return (
        b"".join(_encode_field(1, piece) for piece in piece_protos)
        + _encode_field(2, trainer_spec)
        + _encode_field(3, normaliser_spec)
    )


def _to_id_lists(encoded: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(np.concatenate(encoded), [len(ids) for ids in encoded])


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_ALPHABET)[0]


def _encode_field(field_number: int, value: bytes | float | int) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
    )
