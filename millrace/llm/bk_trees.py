"""Vectorised BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), stored together in flat arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_NUM_DISTANCES = 65
_MAX_FRONTIER = 100_000


@dataclass(frozen=True)
class BKForest:
    """A forest with one BK-tree per shard. Child nodes are keyed by their Hamming distance to the parent."""

    shards: np.ndarray
    """The shard IDs in ascending order."""
    roots: np.ndarray
    """The root node of each shard."""
    values: np.ndarray
    """The fingerprint of each node."""
    edges: np.ndarray
    """The edge keys, encoded as ``parent * 65 + distance``, in ascending order."""
    children: np.ndarray
    """The child node of each edge."""

    @classmethod
    def grow(cls, shards: np.ndarray, values: np.ndarray) -> BKForest:
        """Build the forest by inserting each value into its shard's tree, one level of all trees per iteration."""
        shard_ids, roots, tree_idx = np.unique(
            shards, return_index=True, return_inverse=True
        )
        nodes = np.arange(len(values))
        parents = roots[tree_idx]
        edges, children = [nodes[:0]], [nodes[:0]]
        while (is_pending := nodes != parents).any():
            nodes = nodes[is_pending]
            parents = parents[is_pending]
            edge_keys = parents * _NUM_DISTANCES + hamming_distance(
                values[nodes], values[parents]
            )
            new_edges, first_idx, inverse_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(nodes[first_idx])
            parents = nodes[first_idx][inverse_idx]
        order = np.argsort(np.concatenate(edges))
        return cls(
            shard_ids,
            roots,
            values,
            np.concatenate(edges)[order],
            np.concatenate(children)[order],
        )

    def search(
        self, shards: np.ndarray, values: np.ndarray, radius: int
    ) -> Iterator[np.ndarray]:
        """Yield batches of (value, match) pairs for smaller fingerprints within ``radius`` in the value's shard.

        By the triangle inequality, matches below a node at distance d can only be reached through edges labelled
        d - radius to d + radius, so all other edges are pruned.
        """
        has_tree = np.isin(shards, self.shards)
        stack = [
            (
                values[has_tree],
                self.roots[np.searchsorted(self.shards, shards[has_tree])],
            )
        ]
        while stack:
            queries, nodes = stack.pop()
            if len(queries) > _MAX_FRONTIER:
                stack.extend(
                    zip(
                        np.array_split(queries, 2),
                        np.array_split(nodes, 2),
                        strict=True,
                    )
                )
            elif len(queries):
                candidates = self.values[nodes]
                distance = hamming_distance(queries, candidates)
                yield np.column_stack([queries, candidates])[
                    (distance <= radius) & (candidates < queries)
                ]
                start = np.searchsorted(
                    self.edges,
                    nodes * _NUM_DISTANCES + np.maximum(distance - radius, 0),
                )
                end = np.searchsorted(
                    self.edges,
                    nodes * _NUM_DISTANCES
                    + np.minimum(distance + radius + 1, _NUM_DISTANCES),
                )
                counts = end - start
                edge_idx = np.repeat(end - np.cumsum(counts), counts) + np.arange(
                    counts.sum()
                )
                stack.append((np.repeat(queries, counts), self.children[edge_idx]))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between two arrays of signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
