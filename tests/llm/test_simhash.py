"""Tests for SimHash clustering and BK-trees against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from millrace.llm import jobs, simhash
from millrace.llm.bk_trees import BKForest
from millrace.llm.documents import DOCUMENTS, filter_kept_documents
from tests.llm.samples import EDGE_CASE_DOCS, INVALID_ID_DOCS
from tests.support import collect_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hash_bits = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def find_pairs_within_radius(fingerprints, radius=3):
    return {
        (b, a)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    }


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def generate_clustered_fingerprints():
    """Generate a dense cluster, a long chain with Hamming distance 3 per step, and unrelated fingerprints."""
    rng = random.Random(1)

    def flip_random_bits(value, num_bits):
        return value ^ sum(
            1 << position for position in rng.sample(range(64), num_bits)
        )

    chain = [rng.getrandbits(64)]
    for _ in range(40):
        chain.append(flip_random_bits(chain[-1], 3))
    cluster = [flip_random_bits(2**63 + 5, rng.randint(0, 5)) for _ in range(500)]
    fingerprints = chain + cluster + [rng.getrandbits(64) for _ in range(99)]
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def assert_matches_brute_force(result_df, docs):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    fingerprints = {value for _, value in doc_fingerprints}
    components = reference_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    )
    min_doc_ids = {
        components[value]: doc_id
        for doc_id, value in sorted(doc_fingerprints, reverse=True)
    }
    expected = sorted(
        (doc_id, f"{value:016x}", min_doc_ids[components[value]])
        for doc_id, value in doc_fingerprints
    )
    assert collect_rows(result_df, "doc_id", "fingerprint", "component_id") == expected


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints()
    shards = np.zeros(len(fingerprints), np.int64)
    pairs = np.concatenate(
        list(BKForest.grow(shards, fingerprints).search(shards, fingerprints, radius))
    )
    assert sorted(map(tuple, pairs.tolist())) == sorted(
        find_pairs_within_radius(fingerprints.tolist(), radius)
    )


@pytest.mark.parametrize("max_broadcast_nodes", [0, 10**6])
def test_splitting_oversized_shards_preserves_components(frame, max_broadcast_nodes):
    fingerprints = generate_clustered_fingerprints().tolist()
    fingerprints_df = frame([(value,) for value in fingerprints], "fingerprint bigint")
    edges = collect_rows(
        simhash.build_spanning_edges(fingerprints_df, 3, 100, max_broadcast_nodes)
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    )


def test_sample_corpus(spark, data_dir):
    docs = collect_rows(DOCUMENTS.read(spark, data_dir), "doc_id", "text")
    assert_matches_brute_force(jobs.near_duplicate_groups(spark, data_dir), docs)


def test_edge_case_texts(corpus):
    assert_matches_brute_force(
        simhash.find_near_duplicates(corpus(EDGE_CASE_DOCS)), EDGE_CASE_DOCS
    )


def test_null_and_duplicate_ids(corpus, split_hot_keys):
    docs_df = corpus(INVALID_ID_DOCS * 2)
    deduplicated_df = filter_kept_documents(
        docs_df, simhash.find_near_duplicates(docs_df)
    )
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == sorted(
        set(INVALID_ID_DOCS[1:])
    )


def test_empty_table(corpus):
    assert simhash.find_near_duplicates(corpus([])).isEmpty()
