"""Shared tokenizer utilities: vocabulary file lookup and a cache of token ids for short text spans."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.batches import to_list_array, sizes_to_offsets

CHUNK_BYTES = 8 << 20
MAX_MEMO_BYTES = 48 << 20

_SPAN_BATCH_SIZE = 1000


def resolve_vocabulary_file(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


class SpanCache:
    """Caches the token ids of spans, such as words, so that the tokenizer does not encode them again.

    When full, the cache evicts its newer half, since frequent spans tend to be seen first. Each call scans the whole
    cache once, so callers should pass about ``CHUNK_BYTES`` of text at a time.
    """

    def __init__(self) -> None:
        # Store ids as raw bytes, which Arrow gathers much faster than lists.
        self._known = pa.table(
            dict.fromkeys(("span", "ids"), pa.array([], pa.binary()))
        )

    def encode(
        self, texts: pa.ListArray, encode_spans: Callable[[list[bytes]], pa.ListArray]
    ) -> list[np.ndarray]:
        """Return the token ids of each text, where each text is given as a list of spans."""
        spans = texts.flatten().cast(pa.binary()).dictionary_encode()
        while self._known.nbytes > MAX_MEMO_BYTES:
            self._known = self._known.take(np.arange(len(self._known) // 2))
        dictionary_indices = pc.index_in(self._known["span"], spans.dictionary)
        hits = dictionary_indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(dictionary_indices.is_valid())
        misses = np.delete(np.arange(len(spans.dictionary)), hits)
        new_spans = spans.dictionary.take(misses)
        batches = (
            new_spans[start : start + _SPAN_BATCH_SIZE]
            for start in range(0, len(misses), _SPAN_BATCH_SIZE)
        )
        new_ids = pa.chunked_array(
            [_to_binary_array(encode_spans(batch.to_pylist())) for batch in batches],
            pa.binary(),
        )
        self._known = pa.concat_tables(
            [
                self._known,
                pa.table({"span": new_spans, "ids": new_ids.combine_chunks()}),
            ]
        )
        row_indices = np.argsort(np.concatenate([hits, misses]))[
            spans.indices.to_numpy()
        ]
        ids = pa.concat_arrays(
            [cached_ids.combine_chunks(), new_ids.combine_chunks()]
        ).take(row_indices)
        ids_per_text = pc.binary_join(
            to_list_array(ids, texts.value_lengths().to_numpy()), b""
        )
        return [np.frombuffer(raw, np.int32) for raw in ids_per_text.to_pylist()]


def _to_binary_array(ids: pa.ListArray) -> pa.Array:
    offsets = (4 * sizes_to_offsets(ids.value_lengths().to_numpy())).astype(np.int32)
    data = ids.flatten().cast(pa.int32()).to_numpy().tobytes()
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
