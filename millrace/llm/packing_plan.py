"""Plan how to pack pieces into sequences using only the histogram of their lengths.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021): enumerate the patterns of a few
lengths that fill a sequence, fit their repeat counts to the histogram by non-negative least squares, round, and
pack the remainder by best fit. Every step operates on whole groups of identical sequences, so time and memory depend
on the capacity and not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

LENGTH_CLASSES = 64
MAX_PATTERN_PIECES = 4


class PackingLayout(NamedTuple):
    """A layout shared by ``repeats`` sequences: ``runs`` of (length, piece count), leaving ``room`` tokens unused."""

    room: int
    repeats: int
    runs: tuple[tuple[int, int], ...]


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, max_pieces: int = MAX_PATTERN_PIECES
) -> list[PackingLayout]:
    """Return layouts with exactly one slot for each piece in a histogram of lengths from 1 to ``capacity``."""
    length_counts = np.zeros(capacity + 1, np.int64)
    length_counts[list(histogram)] = list(histogram.values())
    max_class = min(LENGTH_CLASSES, capacity)
    classes = np.rint(np.arange(capacity + 1) * max_class / capacity).astype(int)
    patterns = list(enumerate_packing_patterns(max_class, max_pieces, max_class))
    packing_matrix = np.column_stack(
        [np.bincount(pattern, minlength=max_class + 1) for pattern in patterns]
    ).astype(float)
    repeats = np.rint(
        non_negative_least_squares(packing_matrix, np.bincount(classes, length_counts))
    ).astype(np.int64)
    layouts = [
        layout
        for i in np.flatnonzero(repeats)
        for layout in _allocate_pattern(
            patterns[i], int(repeats[i]), classes, length_counts
        )
    ]
    return pack_best_fit(length_counts, layouts)


def enumerate_packing_patterns(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield each descending integer partition of ``total`` into at most ``max_parts`` parts of up to ``max_value``."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_value), (total - 1) // max_parts, -1):
        for rest in enumerate_packing_patterns(total - first, max_parts - 1, first):
            yield first, *rest


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimises ``||matrix @ x - target||``, using the Lawson-Hanson active-set method."""
    tolerance = 1e-9 * max(np.abs(target).max(), 1.0)
    norms = np.linalg.norm(matrix, axis=0)
    support, weights = np.empty(0, int), np.empty(0)
    for _ in range(30 * len(target)):
        gains = (target - matrix[:, support] @ weights) @ matrix / norms
        if gains.max() <= tolerance:
            break
        support = np.append(support, gains.argmax())
        weights = np.append(weights, 0.0)
        while (
            is_negative := (candidate := np.linalg.lstsq(matrix[:, support], target)[0])
            < 0
        ).any():
            weights += (candidate - weights) * np.min(
                weights[is_negative] / (weights - candidate)[is_negative]
            )
            support = support[weights > tolerance]
            weights = weights[weights > tolerance]
        weights = candidate
    return np.bincount(support, weights, matrix.shape[1])


def pack_best_fit(
    length_counts: np.ndarray, layouts: list[PackingLayout]
) -> list[PackingLayout]:
    """Pack ``length_counts[length]`` pieces of each length into existing or new layouts using best-fit decreasing."""
    layouts = sorted(layouts)
    capacity = len(length_counts) - 1
    for length in np.flatnonzero(length_counts)[::-1].tolist():
        remaining = int(length_counts[length])
        while remaining:
            index = bisect_left(layouts, (length,))
            fits_existing = index < len(layouts)
            target = (
                layouts.pop(index)
                if fits_existing
                else PackingLayout(capacity, remaining, ())
            )
            per_sequence = min(target.room // length, remaining)
            n_sequences = min(target.repeats, remaining // per_sequence)
            insort(
                layouts,
                PackingLayout(
                    target.room - per_sequence * length,
                    n_sequences,
                    (*target.runs, (length, per_sequence)),
                ),
            )
            if fits_existing and n_sequences < target.repeats:
                insort(layouts, target._replace(repeats=target.repeats - n_sequences))
            remaining -= per_sequence * n_sequences
    return layouts


def _allocate_pattern(
    pattern: tuple[int, ...],
    n_sequences: int,
    classes: np.ndarray,
    length_counts: np.ndarray,
) -> Iterator[PackingLayout]:
    """Yield layouts for up to ``n_sequences`` sequences of a pattern, decrementing ``length_counts`` in place.

    Each slot takes the most frequent length in its class, except the last, which takes the longest piece that still
    fits. This avoids wasting capacity by bucketing lengths into classes.
    """
    while n_sequences:
        remaining, free_tokens, selected = (
            length_counts.copy(),
            len(length_counts) - 1,
            Counter(),
        )
        for slot, length_class in enumerate(pattern, start=1):
            feasible = np.flatnonzero(remaining[: free_tokens + 1])
            candidates = (
                feasible[classes[feasible] == length_class]
                if slot < len(pattern)
                else feasible[-1:]
            )
            if not candidates.size:
                return
            length = int(candidates[remaining[candidates].argmax()])
            selected[length] += 1
            remaining[length] -= 1
            free_tokens -= length
        repeats = min(
            n_sequences,
            *(
                int(length_counts[length]) // n_pieces
                for length, n_pieces in selected.items()
            ),
        )
        length_counts -= (length_counts - remaining) * repeats
        n_sequences -= repeats
        yield PackingLayout(free_tokens, repeats, tuple(selected.items()))
