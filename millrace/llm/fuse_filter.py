"""The static 8-bit binary fuse filter of Graf and Lemire, "Binary Fuse Filters" (2022).

A key hashes to one cell in each of three consecutive segments, and the cells are assigned so that those three XOR to
the key's fingerprint. There are no false negatives, and the false positive rate is 1 in 256.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np


@dataclass(frozen=True)
class FuseFilter:
    """An approximate membership filter for signed 64-bit keys, using a little over nine bits per key."""

    seed: int
    segment: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter, retrying with new seeds and slightly more capacity in the rare case that peeling fails."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # The paper's sizing rules for three cells per key.
        segment_length = 1 << min(18, int(math.log(size, 3.33) + 2.25))
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        for seed in count():
            n_segments = max(3, math.ceil(capacity / segment_length)) + seed // 4
            fuse_filter = cls(
                seed, segment_length, np.zeros(n_segments * segment_length, np.uint8)
            )
            if fuse_filter._fill(keys):
                return fuse_filter

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return whether each key may be in the set."""
        indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[indices]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' cell indices, with shape ``(3, len(keys))``, and their 8-bit fingerprints."""
        key_hash = _splitmix64(_splitmix64(keys.view(np.uint64)) + np.uint64(self.seed))
        offset_hash = _splitmix64(key_hash)
        first_segment = (key_hash >> 32) * (len(self.cells) // self.segment - 2) >> 32
        indices = [
            (first_segment + i) * self.segment + (offset_hash >> 21 * i) % self.segment
            for i in range(3)
        ]
        return np.array(indices, np.int64), key_hash.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells in rounds, then set those cells in reverse order. Return True on success."""
        indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(indices.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(key_index_sums, indices.ravel(), np.tile(np.arange(len(keys)), 3))
        rounds = []
        singletons = np.flatnonzero(key_counts == 1)
        while singletons.size:
            peeled, first_idx = np.unique(key_index_sums[singletons], return_index=True)
            rounds.append((peeled, singletons[first_idx]))
            affected_cells = indices[:, peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, 3))
            singletons = affected_cells[key_counts[affected_cells] == 1]
        for peeled, target_cells in reversed(rounds):
            self.cells[target_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.cells[indices[:, peeled]]
            )
        return not key_counts.any()


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that spreads every input bit over the output."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
