"""A trie of shared conversation prefixes, as used for prefix caching or tree-structured training.

Texts are hashed as they are read. A prefix's hash (``mark``) is the XOR of 128-bit hashes of its turns and their
positions, which a running window can compute even for a conversation too long for one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.measures import total
from millrace.llm import zfast_trie
from millrace.llm.expressions import coalesce_to_empty, split_words
from millrace.llm.zfast_trie import END, SEGMENT
from millrace.operators.frames import local_frame, union_by_name
from millrace.operators.joins import salted_join, sparse_join
from millrace.operators.sequences import (
    START,
    SlicedWindowFunction,
    SlicedWindow,
    running_sum,
)
from millrace.operators.skew import find_hot_groups, override_slice_size
from millrace.sources.storage import checkpoint_rows

_ROOT_HASH = f"X'{'00' * 16}'"
_NODE_SCHEMA = (
    "top bigint, steps array<struct<mark binary, words bigint>>, is_inner boolean"
)
_SUBTREE_AGGREGATES = {
    "conv_id": F.min,
    "n_convs": F.sum,
    "n_leaves": F.sum,
    "repeated_words": F.sum,
}
_ID_BLOCK_BITS = 12


def number_turns(conversations: DataFrame) -> DataFrame:
    """Reduce each row to ``conv_id``, a 1-based ``turn``, a role and text hash (``symbol``) and a count of ``words``.

    A null role or text is treated as empty, and texts are never truncated. Null turn numbers sort first, ties are
    broken by role and then text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input gives an empty result.
    """
    messages = conversations.select(
        "conv_id", "turn", coalesce_to_empty("role"), coalesce_to_empty("text")
    )
    symbol = F.expr(
        "unhex(left(sha2(concat(octet_length(role), ':', role, text), 256), 32)) AS symbol"
    )
    n_words = F.size(split_words(F.col("text"))).alias("words")
    row_id = F.monotonically_increasing_id().alias("row")
    turns = checkpoint_rows(
        messages.select("conv_id", "turn", symbol, n_words, row_id), "turns"
    )
    order = ["turn", "row"]

    key = F.xxhash64("conv_id", "turn").alias("slot")
    tie_flags = turns.groupBy(key).agg(
        F.expr("min(xxhash64(symbol)) != max(xxhash64(symbol)) AS is_tied")
    )
    ties = checkpoint_rows(tie_flags.where("is_tied").select("slot"), "tied-turns")
    if not ties.isEmpty():
        # Keep the text only where it is needed to break a tie between different turns with the same number.
        tied = sparse_join(
            messages.select("*", key), ties, ["slot"], "left_semi"
        ).select("*", symbol, n_words, row_id)
        untied = sparse_join(turns.select("*", key), ties, ["slot"], "left_anti")
        turns = checkpoint_rows(union_by_name([untied, tied]), "turns")
        order = ["turn", "role", "text", "row"]
    numbered = SlicedWindow(turns, ["conv_id"], order).annotate(
        turns, place=running_sum(F.lit(1))
    )
    return numbered.selectExpr("conv_id", "place AS turn", "symbol", "words")


@dataclass(frozen=True)
class ConversationTrie:
    """A trie of compacted ``nodes``, with ``endings`` mapping each ``conv_id`` to its final prefix hash (``mark``).

    Both are plain tables, which can be persisted and extended with more conversations later. The methods take turns
    in the format returned by ``number_turns``; turn numbers may have gaps.
    """

    nodes: DataFrame
    endings: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> ConversationTrie:
        """Create a trie with no conversations and no prefixes."""
        return cls(
            local_frame(spark, [], _NODE_SCHEMA),
            local_frame(spark, [], "conv_id bigint, mark binary"),
        )

    def insert(
        self, turns: DataFrame, conv_ids: DataFrame | None = None
    ) -> ConversationTrie:
        """Return a trie with the new conversations added. Any in ``conv_ids`` that have no turns end at the root."""
        paths = checkpoint_rows(_build_paths(turns), "conversation-paths")
        ends = paths.selectExpr("conv_id", "top", f"{END} AS mark")
        if conv_ids is not None:
            ends = union_by_name(
                [
                    ends,
                    conv_ids.selectExpr(
                        "conv_id", "-1L AS top", f"{_ROOT_HASH} AS mark"
                    ),
                ]
            )
        endings = ends.groupBy("conv_id").agg(F.max_by("mark", "top").alias("mark"))
        return ConversationTrie(
            zfast_trie.insert(self.nodes, paths), union_by_name([self.endings, endings])
        )

    def shared_turns(self, turns: DataFrame) -> DataFrame:
        """Return the turn and word counts of each conversation's longest prefix match in the trie."""
        paths = checkpoint_rows(_build_paths(turns), "conversation-paths")
        matches = zfast_trie.locate(
            self.nodes, paths, zfast_trie.find_hot_prefixes(paths)
        )
        shared_words = F.expr(
            "sum(steps[shared].words - steps[0].words) AS shared_words"
        )
        return matches.groupBy("conv_id").agg(
            F.sum("shared").alias("shared_turns"), shared_words
        )

    def prefixes(self) -> DataFrame:
        """Expand the compacted edges into one row per distinct prefix, including the empty prefix at ``depth`` 0.

        ``conv_id`` is the smallest id of the ``n_convs`` conversations with the prefix, and ``parent_conv_id`` is the
        same for its parent. ``n_leaves`` counts the leaves in its subtree, and ``saved_tokens`` the words in that
        subtree that duplicate another conversation's. ``mark`` is the join key to ``endings``.
        """
        totals = _aggregate_subtrees(self._own_figures())
        edges = self.nodes.selectExpr(
            f"{END} AS mark", "steps[0].mark AS above", "top", "steps"
        )
        with_parents = _join_ancestors(
            edges, totals.selectExpr("mark AS above", "conv_id AS parent_conv_id")
        )
        root_steps = f"array(named_struct('mark', NULL, 'words', 0L), named_struct('mark', {_ROOT_HASH}, 'words', 0L))"
        compacted = totals.join(with_parents, "mark", "left").withColumns(
            {
                "top": F.expr("coalesce(top, -1)"),
                "steps": F.expr(f"coalesce(steps, {root_steps})"),
            }
        )
        return compacted.selectExpr(
            "*", "explode(sequence(1, size(steps) - 1)) AS step"
        ).selectExpr(
            "conv_id",
            "top + step AS depth",
            "IF(step = 1, parent_conv_id, conv_id) AS parent_conv_id",
            "n_convs",
            "IF(step = size(steps) - 1, n_children, 1) AS n_children",
            "n_leaves",
            "repeated_words - (n_convs - 1) * steps[step - 1].words - steps[0].words AS saved_tokens",
            "steps[step].mark AS mark",
        )

    def _own_figures(self) -> DataFrame:
        """Return the contribution of each compacted node, and of the root, to the subtree aggregates.

        Summed over a subtree, ``repeated_words`` is its conversations' total word count minus the words on its edges.
        """
        words = "steps[size(steps) - 1].words"
        edges = self.nodes.selectExpr(
            f"{END} mark",
            "steps[0].mark above",
            f"{words} words",
            "steps[0].words earlier",
        )
        children = self.nodes.selectExpr("steps[0].mark AS mark", "1 AS child")
        sums = {
            "n_children": "child",
            "n_convs": "ending",
            "words": "words",
            "earlier": "earlier",
        }
        return (
            union_by_name(
                [edges, children, self.endings.withColumn("ending", F.lit(1))]
            )
            .groupBy("mark")
            .agg(
                F.max("above").alias("above"),
                F.min("conv_id").alias("conv_id"),
                *(total(column).alias(name) for name, column in sums.items()),
            )
            .withColumn("n_leaves", F.expr("bigint(n_children = 0)"))
            .withColumn("repeated_words", F.expr("n_convs * words - (words - earlier)"))
            .drop("words", "earlier")
        )


def prefix_report(trie: ConversationTrie) -> DataFrame:
    """Return ``prefixes`` with ``ends_sha256``, a digest of the ascending, comma-separated ids that end at each prefix.

    SHA-256 is sequential, so one task must process all of a prefix's ids. They are concatenated into blocks first
    and then streamed through that task.
    """

    def compute_digests(blocks: Iterable[dict]) -> Iterator[dict]:
        for prefix_hash, prefix_blocks in groupby(blocks, itemgetter("mark")):
            digest = hashlib.sha256()
            for i, block in enumerate(prefix_blocks):
                digest.update(b"," * (i > 0) + block["ids"].encode())
            yield {"mark": prefix_hash, "ends_sha256": digest.hexdigest()}

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digest_rows in batched(
            compute_digests(row for batch in batches for row in batch.to_pylist()),
            10_000,
        ):
            yield pa.RecordBatch.from_pylist(list(digest_rows))

    grouped = trie.endings.dropna().groupBy(
        "mark", F.shiftright("conv_id", _ID_BLOCK_BITS).alias("block")
    )
    blocks = grouped.agg(
        F.expr(
            "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',') AS ids"
        )
    )
    ordered = blocks.repartition("mark").sortWithinPartitions("mark", "block")
    report = trie.prefixes().join(
        ordered.mapInArrow(hash_partition, "mark binary, ends_sha256 string"),
        "mark",
        "left",
    )
    return report.drop("mark").fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _build_paths(turns: DataFrame) -> DataFrame:
    """Split conversations into paths of at most ``SEGMENT`` turns, with the prefix hash and word count at each step."""

    def step_sql(high: str, low: str, words: str) -> str:
        return f"named_struct('mark', unhex(lpad(hex({high}), 16, '0') || lpad(hex({low}), 16, '0')), 'words', {words})"

    window = SlicedWindow(turns, ["conv_id"], ["turn"])
    hashed = window.annotate(turns, depth=running_sum(F.lit(1))).withColumns(
        {
            "own_high": F.xxhash64("depth", "symbol"),
            "own_low": F.xxhash64("symbol", "depth"),
        }
    )
    prefixes = window.annotate(
        hashed,
        high=_running_xor("own_high"),
        low=_running_xor("own_low"),
        through=running_sum("words"),
    )
    before = step_sql("high ^ own_high", "low ^ own_low", "through - words")
    after = step_sql("high", "low", "through")
    agg_sql = f"sort_array(collect_list(struct(depth, {before} AS before, {after} AS after))) AS turns"
    paths = prefixes.groupBy(
        "conv_id", F.expr(f"(depth - 1) div {SEGMENT} * {SEGMENT} AS top")
    ).agg(F.expr(agg_sql))
    return paths.selectExpr(
        "conv_id", "top", "array_prepend(turns.after, turns[0].before) AS steps"
    )


def _running_xor(column: str) -> SlicedWindowFunction:
    def merge(local: Column, carry: Column) -> Column:
        return local.bitwiseXOR(F.coalesce(carry, F.lit(0)))

    return SlicedWindowFunction(
        within=lambda window: F.bit_xor(column).over(window.rowsBetween(START, 0)),
        summary=lambda position: F.bit_xor(column),
        across=lambda summary, window: F.bit_xor(summary).over(
            window.rowsBetween(START, -1)
        ),
        merge=merge,
    )


def _aggregate_subtrees(nodes: DataFrame) -> DataFrame:
    """Compute ``_SUBTREE_AGGREGATES`` over each node's subtree in a logarithmic number of checkpointed passes.

    Uses pointer jumping: each pass sends a node's partial aggregates to its ``above`` ancestor, then doubles the jump.
    """
    nodes = checkpoint_rows(nodes, "subtrees")
    while not (active := nodes.where("above IS NOT NULL")).isEmpty():
        contributions = active.select(
            F.col("above").alias("mark"), *_SUBTREE_AGGREGATES
        )
        ancestors = _join_ancestors(
            active.select("mark", "above"),
            active.selectExpr("mark above", "above further"),
        )
        parts = [
            nodes.drop("above"),
            contributions,
            ancestors.selectExpr("mark", "further AS above"),
        ]
        aggregates = {"above": F.max, "n_children": F.max, **_SUBTREE_AGGREGATES}
        totals = (
            union_by_name(parts)
            .groupBy("mark")
            .agg(*(agg(name).alias(name) for name, agg in aggregates.items()))
        )
        nodes = checkpoint_rows(totals, "subtrees")
    return nodes.drop("above")


def _join_ancestors(nodes: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Left-join nodes to their ancestors on ``above``, salting hot keys to reduce skew from common prefixes."""
    with override_slice_size(nodes.sparkSession, zfast_trie.SLICE_PATHS):
        hot_keys = find_hot_groups(nodes, ["above"])
    return salted_join(nodes, ancestors, ["above"], "left", hot_keys, F.hash("mark"))
