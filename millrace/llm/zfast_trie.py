"""A z-fast trie (Belazzougui, Boldi and Vigna, 2010) stored as a DataFrame, with search and insertion done by joins.

A prefix is identified by its hash, ``mark``. Paths and compacted nodes share a schema: their starting depth ``top``,
and ``steps``, which holds one struct with a ``mark`` per depth from there to their end. A node's first step is thus
its parent's last, and its second step is its name. An internal node can also be looked up by its handle: the prefix
hash at its two-fattest depth, the depth along its edge with the most trailing zeros.

A long string is split into several paths at multiples of ``SEGMENT``. This bounds the row size, and since each hash
covers the entire prefix, the paths of one string can be inserted in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.frames import union_by_name
from millrace.operators.joins import salted_join
from millrace.operators.skew import HotGroups, find_hot_groups, override_slice_size
from millrace.sources.storage import checkpoint_rows

SEGMENT = 256
END = "steps[size(steps) - 1].mark"

# The number of full-length paths whose total step count matches the row count of a default slice.
SLICE_PATHS = 100


def find_hot_prefixes(paths: DataFrame) -> HotGroups | None:
    """Find prefixes shared by enough paths or nodes to cause skew. Every search join key is one of their hashes."""
    with override_slice_size(paths.sparkSession, SLICE_PATHS):
        return find_hot_groups(
            paths.selectExpr("explode(steps.mark) AS mark"), ["mark"]
        )


def locate(
    nodes: DataFrame, paths: DataFrame, hot_prefixes: HotGroups | None
) -> DataFrame:
    """Annotate each path with the number of steps ``shared`` with the trie and where it leaves its exit node.

    ``low`` is the end of the deepest internal node on the path, found by fat binary search with one join per probe.
    ``cut`` is the match length along the next edge; it is null unless that edge must be split or gets its first child.
    """

    def join_lookup(
        queries: DataFrame, key_sql: str, lookup_table: DataFrame
    ) -> DataFrame:
        # Replace a null join key with the path's last hash, which spreads such paths across tasks.
        keyed = queries.withColumn("mark", F.expr(f"coalesce({key_sql}, {END})"))
        return salted_join(
            keyed, lookup_table, ["mark"], "left", hot_prefixes, F.hash(*paths.columns)
        )

    start_sql = f"int(top % {SEGMENT})"
    internal_nodes = nodes.where("is_inner").selectExpr(
        "steps", f"{start_sql} AS start", f"{start_sql} + size(steps) - 1 AS extent"
    )
    handle_sql = f"steps[{_two_fattest_sql('start', 'extent')} - start].mark AS mark"
    handles = internal_nodes.selectExpr(handle_sql, "start", "extent", f"{END} AS node")
    max_extent = internal_nodes.agg(F.max("extent")).first()[0] or 0
    search_state = paths.selectExpr(
        "*", "0 AS low", f"least(size(steps) - 1, {max_extent}) AS high"
    )
    for _ in range(max_extent.bit_length()):
        probe_sql = _two_fattest_sql("low", "high")
        bounds_sql = f"""CASE
            WHEN low = high THEN array(low, high)
            WHEN node IS NULL THEN array(low, {probe_sql} - 1)
            WHEN get(steps, extent).mark = node THEN array(extent, high)
            ELSE array(start, start)
        END AS bounds"""
        probe_results = join_lookup(
            search_state, f"IF(low < high, steps[{probe_sql}].mark, NULL)", handles
        ).selectExpr("*", bounds_sql)
        search_state = probe_results.selectExpr(
            *paths.columns, "bounds[0] AS low", "bounds[1] AS high"
        )

    exit_edges = join_lookup(
        search_state,
        "get(steps, low + 1).mark",
        nodes.selectExpr("steps[1].mark AS mark", "steps.mark AS edge"),
    )
    match_length_sql = f"greatest(size(array_intersect(slice(steps.mark, low + 2, {SEGMENT}), edge)), 0) AS along"
    cut_sql = "IF(along > 0 AND (along < size(edge) - 1 OR low + along < size(steps) - 1), along, NULL) AS cut"
    return exit_edges.selectExpr("*", match_length_sql).selectExpr(
        *paths.columns, "low", "low + along AS shared", cut_sql
    )


def insert(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the trie with all ``paths`` inserted, so that each ends at a node boundary.

    Paths that diverge onto the same new branch may share a longer prefix that is not yet in the trie. Each batch
    therefore inserts one path per new branch, and the others are located again. The choice is effectively random, so
    the expected number of batches is logarithmic even in a deep trie. Each batch is checkpointed.
    """
    hot_prefixes = find_hot_prefixes(paths)
    pending = (
        paths.selectExpr("top", "steps", f"{END} AS mark")
        .dropDuplicates(["mark"])
        .drop("mark")
    )
    while True:
        located_paths = checkpoint_rows(
            locate(nodes, pending, hot_prefixes), "located-paths"
        )
        diverging_paths = located_paths.where("shared < size(steps) - 1")
        updated_nodes = checkpoint_rows(
            union_by_name(
                [_split_edges(nodes, located_paths), _create_leaves(diverging_paths)]
            ),
            "trie-nodes",
        )
        nodes = updated_nodes.drop("contested")
        pending = diverging_paths.select("top", "steps")
        if updated_nodes.where("contested").isEmpty():
            return nodes


def _two_fattest_sql(low: str, high: str) -> str:
    """Return SQL for the integer in ``(low, high]`` with the most trailing zero bits."""
    return f"({high} & shiftleft(-1, length(bin({low} ^ {high})) - 1))"


def _split_edges(nodes: DataFrame, located_paths: DataFrame) -> DataFrame:
    """Split nodes wherever a path diverges or ends. A part that ends at a split point becomes an internal node."""
    splits_by_node = located_paths.where("cut IS NOT NULL").groupBy(
        F.expr("get(steps, low + 1).mark AS name")
    )
    named_nodes = nodes.selectExpr("*", "steps[1].mark AS name")
    boundaries_sql = "sort_array(array_union(coalesce(cuts, array()), array(0, size(steps) - 1))) AS borders"
    split_nodes_sql = """inline(transform(slice(borders, 2, size(borders)), (last, number) -> named_struct(
        'top', top + borders[number],
        'steps', slice(steps, borders[number] + 1, last - borders[number] + 1),
        'is_inner', is_inner OR array_contains(cuts, last) IS TRUE)))"""
    with_splits = named_nodes.join(
        splits_by_node.agg(F.collect_set("cut").alias("cuts")), "name", "left"
    )
    return with_splits.selectExpr("*", boundaries_sql).selectExpr(split_nodes_sql)


def _create_leaves(diverging_paths: DataFrame) -> DataFrame:
    """Create a leaf per new branch from one path's unmatched suffix, flagged ``contested`` if other paths share the branch."""
    leaf_sql = f"named_struct('top', top + shared, 'steps', slice(steps, shared + 1, {SEGMENT + 1}), 'is_inner', false)"
    aggregations = F.expr(f"min_by({leaf_sql}, {END}) AS leaf"), F.expr(
        f"min({END}) != max({END}) AS contested"
    )
    return (
        diverging_paths.groupBy(F.expr("steps[shared + 1].mark"))
        .agg(*aggregations)
        .select("leaf.*", "contested")
    )
