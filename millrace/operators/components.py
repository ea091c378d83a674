"""Connected components, based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.operators.skew import materialize_for_sampling
from millrace.sources.storage import checkpoint_rows


def cluster_by_shared_value(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Cluster the distinct ``id`` values of ``ids`` into connected components.

    ``links`` has ``id`` and one or more value columns; ids that match on all value columns are linked. The result
    has ``id``, ``cluster_id`` (the cluster's minimum id) and ``cluster_size``.

    Ids that share a value get an edge to their minimum id, the hub, rather than pairwise edges. Only edges between
    hubs are processed further, so the many ids that share a very common value stay out of the iteration.
    """
    value_cols = [name for name in links.columns if name != "id"]
    shared_values = (
        links.groupBy(*value_cols)
        .agg(F.min("id").alias("hub"), F.max("id").alias("greatest"))
        .where("hub != greatest")
    )
    id_to_hub = checkpoint_rows(
        lookup_join(links, shared_values, value_cols, "inner")
        .select("id", "hub")
        .distinct(),
        "ties",
    )
    min_hubs = id_to_hub.groupBy("id").agg(F.min("hub").alias("anchor"))
    hub_edges = lookup_join(id_to_hub, min_hubs, ["id"]).selectExpr(
        "hub AS child", "anchor AS parent"
    )
    with_roots = lookup_join(
        min_hubs, find_component_roots(hub_edges).toDF("anchor", "root"), ["anchor"]
    )
    members = materialize_for_sampling(
        with_roots.selectExpr("id", "coalesce(root, anchor) AS cluster_id"), "members"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    clustered_df = lookup_join(members, cluster_sizes, ["cluster_id"])
    return (
        ids.select("id")
        .distinct()
        .join(clustered_df, "id", "left")
        .select(
            "id",
            F.coalesce("cluster_id", "id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Reduce ``(child, parent)`` edges to one edge from each non-root node to its component's minimum node.

    Each iteration roughly halves the longest path, and the number of edges never grows.
    """
    oriented_edges = edges.select(
        F.greatest("child", "parent").alias("child"),
        F.least("child", "parent").alias("parent"),
    )
    edges = checkpoint_rows(
        oriented_edges.where(F.col("child") != F.col("parent")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = checkpoint_rows(_merge_parents(_compress_paths(edges)), "edges")
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("child", "parent")
    return lookup_join(edges, grandparents, ["parent"]).select(
        "child", F.coalesce("least", "parent").alias("parent")
    )


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Keep only each child's minimum parent, and reattach its other parents as children of that parent."""
    new_child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined_df = lookup_join(edges, _get_min_parents(edges), ["child"])
    return joined_df.select(
        new_child.alias("child"), F.col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child occurs in exactly one edge, and is therefore never a parent."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return nodes.where("is_child AND edges > 1").isEmpty()
