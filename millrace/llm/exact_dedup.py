"""Exact deduplication of batches against immutable snapshots.

Freezing a batch groups its duplicates by a 64-bit digest and builds a binary fuse filter per bucket of digests.
A later batch probes those filters with its digests, and only the positives are joined to the snapshot's buckets.
Every match, within a batch or across batches, is then verified byte by byte, so a digest collision never merges
two texts. Texts count as equal if they are identical after removing ASCII white space.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from millrace.llm.documents import document_key, join_on_doc_key
from millrace.llm.expressions import coalesce_to_empty, remove_white_space
from millrace.llm.fuse_filter import FuseFilter
from millrace.operators.frames import repartition_if_small, union_by_name
from millrace.operators.joins import lookup_join
from millrace.session import run_concurrently, new_checkpoint_dir
from millrace.sources import files, storage

DIGEST_BITS = 64
DIGESTS_PER_FILTER = 500_000

_FILTER_SCHEMA = "bucket int, seed int, segment int, cells binary"


class Snapshot:
    """An immutable batch of documents and the index that ``freeze`` wrote for it to ``path``.

    Pass ``members`` if the per-document digests are stored elsewhere.
    """

    def __init__(
        self, docs: DataFrame, path: str, members: DataFrame | None = None
    ) -> None:
        spark = docs.sparkSession
        self.texts = _select_keyed_texts(docs)
        self.members = (
            storage.read_table(spark, path, "members") if members is None else members
        )
        self.groups, self.filters = (
            storage.read_table(spark, path, name) for name in ("groups", "filters")
        )
        self.buckets = json.loads(files.read_text(spark, f"{path}/layout.json"))[
            "buckets"
        ]

    @classmethod
    def freeze(
        cls, docs: DataFrame, path: str | None = None, digest_bits: int = DIGEST_BITS
    ) -> Snapshot:
        """Index a batch in a new directory. Snapshots that are compared must have the same ``digest_bits``."""
        path = path or new_checkpoint_dir(docs.sparkSession, "snapshot")
        if files.exists(docs.sparkSession, f"{path}/layout.json"):
            raise FileExistsError(f"{path} already holds a snapshot")
        _write_index(
            storage.write_table(_compute_digests(docs, digest_bits), path, "members"),
            path,
        )
        return cls(docs, path)

    def screen(self, incoming: Snapshot) -> DataFrame:
        """Return the digests of ``incoming`` that this snapshot may contain.

        Filters grow with the data, so each is cogrouped with its bucket's digests. Bucket counts are powers of two;
        if ``incoming`` has more buckets, filters are replicated across them, which keeps group sizes bounded.
        """
        n_buckets = max(self.buckets, incoming.buckets)
        sub_buckets = F.explode(
            F.sequence("bucket", F.lit(n_buckets - 1), F.lit(self.buckets))
        )
        filters = self.filters.withColumn("bucket", sub_buckets).groupBy("bucket")
        return (
            _group_by_bucket(incoming.groups, n_buckets)
            .cogroup(filters)
            .applyInArrow(_probe_filter, "digest bigint")
        )


def find_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Deduplicate one table in several batches; see ``find_duplicates_across_snapshots`` for the output schema.

    The batch count does not affect the result. Texts are read twice: to hash them, and to fetch candidate duplicates.
    """

    def assign_batch(id_column: str) -> Column:
        return F.pmod(F.xxhash64(id_column), F.lit(batches))

    path = new_checkpoint_dir(docs.sparkSession, "snapshots")
    with_batch = _compute_digests(docs, DIGEST_BITS).withColumn(
        "batch", assign_batch("doc_key.doc_id")
    )
    digests = storage.write_table(with_batch, path, "members", partition_by="batch")

    def freeze(batch_id: int) -> Snapshot:
        members = digests.where(F.col("batch") == batch_id).drop("batch")
        _write_index(members, f"{path}/{batch_id}")
        return Snapshot(
            docs.where(assign_batch("doc_id") == batch_id),
            f"{path}/{batch_id}",
            members,
        )

    return _resolve_duplicates(
        run_concurrently(docs.sparkSession, freeze, range(batches)),
        _select_keyed_texts(docs),
    )


def find_duplicates_across_snapshots(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Find exact duplicates within and across the snapshots, which are listed in order of arrival.

    Returns one row per input row: ``doc_id``; ``keep_id``, the group's document with the most characters and then the
    smallest id; ``group_size``; ``kept``; ``text_sha256``, the hash of the text without white space; and ``doc_key``,
    the join key used by ``documents.filter_kept_documents``.

    Null, empty and blank texts are equal. Texts are never truncated. Duplicate rows are each counted and get the same
    result, and null ids sort last. Other columns are ignored, and empty tables give an empty result.
    """
    return _resolve_duplicates(
        snapshots, union_by_name(snapshot.texts for snapshot in snapshots)
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), coalesce_to_empty("text"))


def _compute_digests(docs: DataFrame, digest_bits: int) -> DataFrame:
    bodies = repartition_if_small(
        docs.select("doc_id", coalesce_to_empty("text"))
    ).select(document_key(), "text", _normalised_body())
    return bodies.select(
        "doc_key",
        F.length("text").alias("n_chars"),
        F.shiftright(F.xxhash64("body"), DIGEST_BITS - digest_bits).alias("digest"),
        F.unhex(F.sha2("body", 256)).alias("sha256"),
    )


def _write_index(members: DataFrame, path: str) -> None:
    """Write each digest's representative and each bucket's filter, then ``layout.json`` as the commit marker."""
    spark = members.sparkSession
    groups = storage.write_table(
        members.groupBy("digest").agg(F.min("doc_key").alias("holder")), path, "groups"
    )
    n_buckets = (
        1
        << max(
            groups.count() // DIGESTS_PER_FILTER,
            4 * spark.sparkContext.defaultParallelism,
        ).bit_length()
    )
    storage.write_table(
        _group_by_bucket(groups, n_buckets).applyInArrow(
            _build_filter_row, _FILTER_SCHEMA
        ),
        path,
        "filters",
    )
    files.write_text(spark, f"{path}/layout.json", json.dumps({"buckets": n_buckets}))


def _resolve_duplicates(snapshots: Sequence[Snapshot], texts: DataFrame) -> DataFrame:
    matches = union_by_name(
        _find_first_occurrences(snapshot, snapshots[:i])
        for i, snapshot in enumerate(snapshots)
    )
    matches = _verify_duplicates(storage.checkpoint_rows(matches, "claims"), texts)
    groups = matches.groupBy("holder").agg(
        F.expr("min(struct(-n_chars, doc_key)).doc_key AS keeper"),
        F.count("*").alias("copies"),
    )
    return lookup_join(
        matches,
        storage.checkpoint_rows(groups.where("copies > 1"), "groups"),
        ["holder"],
    ).selectExpr(
        "doc_key.doc_id",
        "coalesce(keeper, doc_key).doc_id AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "coalesce(keeper, doc_key) = doc_key AS kept",
        "lower(hex(sha256)) AS text_sha256",
        "doc_key",
    )


def _find_first_occurrences(batch: Snapshot, earlier: Sequence[Snapshot]) -> DataFrame:
    """Join each batch member to its digest's representative (``holder``) in the first snapshot with that digest."""
    matches = [
        snapshot.groups.join(snapshot.screen(batch), "digest") for snapshot in earlier
    ]
    lookup = union_by_name(
        groups.withColumn("arrival", F.lit(i))
        for i, groups in enumerate([*matches, batch.groups])
    )
    if earlier:
        first_occurrences = lookup.groupBy("digest").agg(
            F.min_by("holder", "arrival").alias("holder")
        )
        lookup = storage.checkpoint_rows(first_occurrences, "holders")
    return lookup_join(
        batch.members, lookup.select("digest", "holder"), ["digest"]
    ).drop("digest")


def _verify_duplicates(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare each candidate duplicate with its representative byte by byte, and regroup hash collisions by content."""
    pairs = matches.where("doc_key != holder").selectExpr(
        "explode(array(doc_key, holder)) AS doc_key", "holder"
    )
    candidates = join_on_doc_key(
        texts, storage.checkpoint_rows(pairs.distinct(), "pairs"), "inner"
    )
    bodies = storage.checkpoint_rows(
        candidates.select("doc_key", "holder", _normalised_body()), "bodies"
    )
    originals = (
        bodies.where("doc_key = holder")
        .selectExpr("holder", "body AS original")
        .distinct()
    )
    compared = lookup_join(
        bodies.where("doc_key != holder"),
        storage.checkpoint_rows(originals, "originals"),
        ["holder"],
    )
    collisions = storage.checkpoint_rows(
        compared.where("body != original").select("doc_key", "body"), "strays"
    )
    if collisions.isEmpty():
        return matches
    representatives = collisions.groupBy("body").agg(F.min("doc_key").alias("own"))
    reassigned = lookup_join(collisions.distinct(), representatives, ["body"]).drop(
        "body"
    )
    return (
        lookup_join(matches, reassigned, ["doc_key"])
        .withColumn("holder", F.coalesce("own", "holder"))
        .drop("own")
    )


def _normalised_body() -> Column:
    return remove_white_space(F.col("text")).cast("binary").alias("body")


def _group_by_bucket(groups: DataFrame, n_buckets: int) -> GroupedData:
    return groups.select(
        F.pmod("digest", F.lit(n_buckets)).cast("int").alias("bucket"), "digest"
    ).groupBy("bucket")


def _build_filter_row(digests: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(digests["digest"].to_numpy())
    int_fields = {
        "bucket": digests["bucket"][0].as_py(),
        "seed": fuse_filter.seed,
        "segment": fuse_filter.segment,
    }
    columns = {
        name: pa.array([value], pa.int32()) for name, value in int_fields.items()
    }
    return pa.table({**columns, "cells": [fuse_filter.cells.tobytes()]})


def _probe_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
    keys = digests["digest"].to_numpy()
    hit_mask = np.zeros(len(keys), bool)
    for row in filters.to_pylist():
        hit_mask |= FuseFilter(
            row["seed"], row["segment"], np.frombuffer(row["cells"], np.uint8)
        ).contains(keys)
    return pa.table({"digest": keys[hit_mask]})
