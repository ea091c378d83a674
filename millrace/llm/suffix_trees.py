"""Longest common extension queries over a chunk of texts, using suffix trees.

One tree is built per text with Ukkonen's algorithm. The trees are attached to a virtual root and traversed in a single
Euler tour, which reduces the lowest common ancestor of two leaves to a range minimum query (Bender and
Farach-Colton, 2000).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np


class RangeMinimumTable:
    """A sparse table for constant-time range minimum queries."""

    def __init__(self, values: np.ndarray, max_range: int) -> None:
        """Support ranges of up to ``max_range`` values. Row k holds the minimum of the 2**k values from each index."""
        self._table = np.empty((max_range.bit_length(), len(values)), np.int32)
        self._table[0] = values
        for level, (prev_row, row) in enumerate(pairwise(self._table)):
            half = 1 << level
            np.minimum(prev_row[:-half], prev_row[half:], out=row[:-half])
            row[-half:] = prev_row[-half:]

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the minimum of each range from ``first`` to ``last``, inclusive."""
        level = np.frexp(last - first + 1)[1] - 1
        return np.minimum(
            self._table[level, first], self._table[level, last + 1 - (1 << level)]
        )

    def next_smaller(self, indices: np.ndarray) -> np.ndarray:
        """Return the index of each next smaller value, or an index beyond ``max_range`` if none is within it.

        The array must end with its minimum value.
        """
        query_values = self._table[0, indices]
        next_indices = indices + 1
        for level in reversed(range(len(self._table))):
            next_indices += (
                self._table[level].take(next_indices) >= query_values
            ) << level
        return next_indices


class SuffixForest:
    """Suffix trees for the texts concatenated in ``symbols`` and delimited by ``offsets``.

    Symbols are positive, except for the 0 that terminates each text. A suffix is identified by its index in ``symbols``.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        parent, depth, label_start, leaves = _build_forest(symbols, offsets)
        first_visit, last_visit = _euler_tour(
            parent, symbols[label_start + depth[parent]]
        )
        tour = np.zeros(2 * len(parent) - 1, np.int32)
        tour[first_visit], tour[last_visit[1:] + 1] = depth, depth[parent[1:]]
        # The tour visits children in symbol order, so it reaches each text's suffixes in lexicographic order.
        self.ranks = first_visit[leaves]
        self._depths = RangeMinimumTable(tour, 4 * int(np.diff(offsets).max()))

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of distinct suffixes of the same text."""
        left, right = self.ranks[left], self.ranks[right]
        return self._depths.between(np.minimum(left, right), np.maximum(left, right))


def build_suffix_tree(text: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Build a suffix tree with Ukkonen's algorithm and return each node's parent, string depth and label start.

    The last symbol of ``text`` must be unique. A node's path label is ``text[label_start : label_start + depth]``.
    Node i is the leaf of suffix i, and node ``len(text)`` is the root.
    """
    root = len(text)
    parent = [root] * (root + 1)
    suffix_link = [root] * (root + 1)
    depth = list(range(root, -1, -1))
    label_start = [*range(root), 0]
    children = [None] * root + [{}]
    # The active point corresponds to text[suffix:end] and is at or below ``node``.
    node, suffix = root, 0
    for end, symbol in enumerate(text):
        # The internal node that still needs a suffix link. Leaf 0 is the sentinel, as leaf links are never followed.
        pending_node = 0
        while suffix <= end:
            edges = children[node]
            edge_symbol = text[suffix + depth[node]]
            child = edges.setdefault(edge_symbol, suffix)
            if child == suffix:
                parent[suffix] = suffix_link[pending_node] = node
                pending_node = 0
            elif depth[child] <= (match_length := end - suffix):
                node = child
                continue
            elif (next_symbol := text[label_start[child] + match_length]) == symbol:
                suffix_link[pending_node] = node
                break
            else:
                edges[edge_symbol] = parent[child] = parent[suffix] = suffix_link[
                    pending_node
                ] = split_node = len(parent)
                parent.append(node)
                suffix_link.append(root)
                depth.append(match_length)
                label_start.append(suffix)
                children.append({next_symbol: child, symbol: suffix})
                pending_node = split_node
            suffix += 1
            node = suffix_link[node]
    return parent, depth, label_start


def _build_forest(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the parent, depth and label start of all nodes under virtual root 0, and the leaf of each suffix."""
    parents, depths, label_starts, tree_sizes = [0], [0], [0], []
    for start, end in pairwise(offsets.tolist()):
        parent, depth, label_start = build_suffix_tree(symbols[start:end].tolist())
        parents += parent
        depths += depth
        label_starts += label_start
        tree_sizes.append(len(parent))
    parent, depth, label_start = (
        np.fromiter(column, np.int64, len(column))
        for column in (parents, depths, label_starts)
    )
    node_offsets = 1 + np.cumsum(tree_sizes) - tree_sizes
    text_lengths = np.diff(offsets)
    parent[1:] += np.repeat(node_offsets, tree_sizes)
    parent[node_offsets + text_lengths] = 0
    label_start[1:] += np.repeat(offsets[:-1], tree_sizes)
    return (
        parent,
        depth,
        label_start,
        np.arange(len(symbols)) + np.repeat(node_offsets - offsets[:-1], text_lengths),
    )


def _euler_tour(
    parent: np.ndarray, edge_symbol: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's first and last index in an Euler tour from node 0, ordering siblings by ``edge_symbol``.

    Subtree sizes are summed bottom-up and offsets top-down by pointer jumping, so a deep tree takes few passes.
    """
    jumps = []
    ancestor = parent.copy()
    descendants = np.flatnonzero(parent)
    while len(descendants):
        jumps.append((descendants, ancestor[descendants]))
        ancestor[descendants] = ancestor[jumps[-1][1]]
        descendants = descendants[ancestor[descendants] > 0]
    subtree_steps = np.full(len(parent), 2)
    for descendants, jump_targets in jumps:
        subtree_steps += np.bincount(
            jump_targets, subtree_steps[descendants], len(parent)
        ).astype(np.int64)

    sorted_nodes = 1 + np.argsort(
        parent[1:] * (edge_symbol.max() + 1) + edge_symbol[1:]
    )
    preceding_steps = (
        np.cumsum(subtree_steps[sorted_nodes]) - subtree_steps[sorted_nodes]
    )
    is_first_child = np.diff(parent[sorted_nodes], prepend=-1) > 0
    first_visit = np.zeros(len(parent), np.int64)
    first_visit[sorted_nodes] = (
        1 + preceding_steps - np.maximum.accumulate(preceding_steps * is_first_child)
    )
    for descendants, jump_targets in jumps:
        first_visit[descendants] += first_visit[jump_targets]
    return first_visit, first_visit + subtree_steps - 2
