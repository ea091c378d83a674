"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

A shard holds the distinct fingerprints that agree on the bits of a mask. The masks guarantee that two fingerprints
within the Hamming radius share a shard, so searching only a fingerprint's own shards misses no matches. Texts are
read once and never shuffled by key.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import as_bytes, map_texts
from millrace.llm.bk_trees import BKForest
from millrace.llm.documents import document_key
from millrace.operators.components import find_component_roots
from millrace.operators.frames import local_frame, union_by_name
from millrace.operators.joins import lookup_join
from millrace.sources.storage import checkpoint_rows

HASH_SEED = 42
MAX_SHARD_SIZE = 512
# A node takes at most 32 bytes, which caps the broadcast at 8 MB.
MAX_BROADCAST_NODES = 250_000

# How many unrelated fingerprints may share a shard by chance before longer masks are used.
_MAX_EXPECTED_COLLISIONS = 8
_HASH_BATCH_SIZE = 1 << 15
_EDGE_SCHEMA = "child bigint, parent bigint"


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row: ``doc_id``; ``fingerprint`` in hex; ``component_id``, the component's smallest id;
    ``kept``, true for that document; and ``doc_key``, the join key for ``documents.filter_kept_documents``.

    Null, empty and blank texts have fingerprint zero and are linked like any other. Text is never truncated.
    Duplicate rows get the same result, and a null id sorts last. Other columns are ignored, and empty input
    produces an empty result.
    """
    doc_fingerprints = checkpoint_rows(
        fingerprints(docs, shingle_words), "fingerprints"
    )
    distinct_fingerprints = checkpoint_rows(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_key").alias("first")),
        "distinct",
    )
    roots = find_component_roots(
        build_spanning_edges(distinct_fingerprints.select("fingerprint"), radius)
    ).toDF("fingerprint", "root")
    members = union_by_name(
        [roots, roots.selectExpr("root AS fingerprint", "root").distinct()]
    )
    members = checkpoint_rows(
        members.join(distinct_fingerprints, "fingerprint"), "linked"
    )
    canonical_docs = members.groupBy("root").agg(F.min("first").alias("leader"))
    with_canonical = lookup_join(members.drop("first"), canonical_docs, ["root"])
    components = distinct_fingerprints.join(
        with_canonical, "fingerprint", "left"
    ).selectExpr("fingerprint", "coalesce(leader, first) AS leader")
    return lookup_join(
        doc_fingerprints, checkpoint_rows(components, "groups"), ["fingerprint"]
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
        "doc_key = leader AS kept",
        "doc_key",
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``doc_key`` and the SimHash ``fingerprint`` of each document.

    A fingerprint bit is set if it is set in over half the shingles' XXH64 hashes. Shingles are word n-grams,
    ASCII-lowercased and joined by a space. A text with fewer than ``shingle_words`` words is a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _compute_fingerprint(text.lower().split(), shingle_words)
                for text in as_bytes(texts)
            ]
        ]

    return map_texts(
        docs, ["doc_id", document_key()], fingerprint_batch, "fingerprint bigint"
    )


def build_spanning_edges(
    distinct_fingerprints: DataFrame,
    radius: int,
    max_shard_size: int = MAX_SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return ``(child, parent)`` edges with the same connected components as all pairs within ``radius``.

    The fingerprints must be distinct and materialised. Trees are built on the executors. If they total at most
    ``max_broadcast_nodes``, they are broadcast and searched from the fingerprints' existing partitions; otherwise,
    each is searched by the task that built it. Tasks reduce their matches to one edge per fingerprint, so a dense
    cluster never emits all its pairs.
    """
    members = _assign_shards(
        distinct_fingerprints, radius, max(max_shard_size, 2**radius)
    )
    by_shard = members.repartition("shard").sortWithinPartitions("shard", "fingerprint")

    def search_local(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shards, values in _rebatch_by_shard(batches):
            yield _build_edge_batch(
                [BKForest.grow(shards, values)], shards, values, radius
            )

    if members.count() > max_broadcast_nodes:
        return by_shard.mapInArrow(search_local, _EDGE_SCHEMA)

    forest_rows = by_shard.mapInArrow(_build_pickled_forests, "forest binary").collect()
    broadcast_forests = distinct_fingerprints.sparkSession.sparkContext.broadcast(
        [row.forest for row in forest_rows]
    )

    def search_broadcast(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forests = [
            BKForest(**pickle.loads(pickled)) for pickled in broadcast_forests.value
        ]
        for batch in batches:
            yield _build_edge_batch(
                forests,
                batch["shard"].to_numpy(),
                batch["fingerprint"].to_numpy(),
                radius,
            )

    return members.mapInArrow(search_broadcast, _EDGE_SCHEMA)


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _assign_shards(
    distinct_fingerprints: DataFrame, radius: int, max_size: int
) -> DataFrame:
    """Return ``shard`` and ``fingerprint`` for shards of 2 to ``max_size`` members; longer masks split larger ones."""
    count = distinct_fingerprints.count()
    matching_blocks = 2
    while count > _MAX_EXPECTED_COLLISIONS * 2 ** (
        64 * matching_blocks // (matching_blocks + radius)
    ):
        matching_blocks += 1
    initial_masks = F.lit(_extend_mask(0, radius, matching_blocks)).cast(
        "array<bigint>"
    )
    pending = distinct_fingerprints.withColumn("mask", F.explode(initial_masks))
    assigned = []
    while True:
        keyed = pending.withColumn("bits", F.expr("fingerprint & mask"))
        shard_sizes = keyed.groupBy("mask", "bits").count().where("count > 1")
        with_sizes = checkpoint_rows(
            lookup_join(keyed, shard_sizes, ["mask", "bits"], "inner"), "shards"
        )
        assigned.append(with_sizes.where(F.col("count") <= max_size))
        oversized = with_sizes.where(F.col("count") > max_size)
        extensions = [
            (mask, _extend_mask(mask, radius, 1))
            for (mask,) in oversized.select("mask").distinct().collect()
        ]
        if not extensions:
            return union_by_name(assigned).select(
                F.xxhash64("mask", "bits").alias("shard"), "fingerprint"
            )
        extended_masks = F.broadcast(
            local_frame(
                distinct_fingerprints.sparkSession,
                extensions,
                "mask bigint, longer array<bigint>",
            )
        )
        pending = (
            oversized.join(extended_masks, "mask")
            .selectExpr("fingerprint", "explode(longer) AS mask")
            .distinct()
        )


def _extend_mask(mask: int, radius: int, matching_blocks: int) -> list[int]:
    """Split the bits outside ``mask`` into blocks and extend it with each combination of ``matching_blocks`` blocks.

    By the pigeonhole principle, flipping ``radius`` bits leaves at least ``matching_blocks`` blocks unchanged.
    """
    free_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not mask & bit
    ]
    blocks = [
        sum(free_bits[start :: radius + matching_blocks])
        for start in range(radius + matching_blocks)
    ]
    return [mask + sum(selected) for selected in combinations(blocks, matching_blocks)]


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches sorted by shard into (shards, fingerprints) arrays that contain only complete shards."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["shard"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if buffer.shape[1] > batch.num_rows and (
            last_shard_start := np.searchsorted(buffer[0], buffer[0, -1])
        ):
            yield buffer[:, :last_shard_start]
            buffer = buffer[:, last_shard_start:]
    if buffer.size:
        yield buffer


def _build_pickled_forests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shards, values in _rebatch_by_shard(batches):
        yield pa.record_batch(
            {"forest": [pickle.dumps(vars(BKForest.grow(shards, values)))]}
        )


def _build_edge_batch(
    forests: Iterable[BKForest], shards: np.ndarray, values: np.ndarray, radius: int
) -> pa.RecordBatch:
    pair_buffer = [np.empty((0, 2), np.int64)]
    num_new_pairs = 0
    for forest in forests:
        for pairs in forest.search(shards, values, radius):
            pair_buffer.append(pairs)
            num_new_pairs += len(pairs)
            if num_new_pairs > 16 * len(values):
                pair_buffer = [_to_star_edges(np.concatenate(pair_buffer))]
                num_new_pairs = 0
    children, parents = _to_star_edges(np.concatenate(pair_buffer)).T
    return pa.record_batch({"child": children, "parent": parents})


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce pairs to one edge from each value to the minimum of its connected component, omitting self-loops."""
    values, endpoints = np.unique(pairs, return_inverse=True)
    parent = np.arange(len(values))
    while ((roots := parent[endpoints.reshape(-1, 2)])[:, 0] != roots[:, 1]).any():
        np.minimum.at(parent, roots.max(axis=1), roots.min(axis=1))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return np.column_stack([values, values[parent]])[values != values[parent]]
