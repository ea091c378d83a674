"""Skew-aware joins that avoid sending all rows of a hot key to one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.frames import union_by_name
from millrace.operators.sequences import SlicedWindow, forward_fill
from millrace.operators.skew import HotGroups, find_hot_groups, is_small

LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
SPARSE_JOIN_TYPES = ("inner", "left_semi", "left_anti")
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_KEYS = 1_000_000
# Maximum Bloom filter size in 64-bit words. At MAX_SCREENED_KEYS it still rejects half of the non-matching keys.
SCREEN_WORDS = 1 << 20
MAX_SCREENED_KEYS = 32 * SCREEN_WORDS


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df``, which may have hot keys, to a lookup ``table`` that has few rows per key.

    Without hot keys this is a plain join. Otherwise the rows of a hot key are salted by their input partition,
    which also spreads exact duplicates and is stable under retries, and the table's rows for that key are
    replicated once per salt.
    """
    return salted_join(
        df, table, keys, how, find_hot_groups(df, keys), F.spark_partition_id()
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_groups: HotGroups | None,
    salt: Column,
) -> DataFrame:
    """Join like ``lookup_join`` with precomputed hot keys, distributing their rows by the integer ``salt``."""
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(f"how must be one of {LOOKUP_JOIN_TYPES}, not {how!r}")
    if hot_groups is None:
        return df.join(table, list(keys), how)
    max_salt = F.coalesce("_cuts", F.lit(0))
    salted_df = hot_groups.mark(df).withColumn("_salt", F.pmod(salt, max_salt + 1))
    replicated_df = hot_groups.mark(table).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    helper_cols = ("_hot", "_cuts")
    return (
        salted_df.drop(*helper_cols)
        .join(replicated_df.drop(*helper_cols), [*keys, "_salt"], how)
        .drop("_salt")
    )


def summary_join(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a narrow summary that is usually tiny, such as the value range of each model.

    The summary is broadcast if it has at most ``max_rows`` rows, and shuffled otherwise.
    """
    head = summary.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return lookup_join(df, summary, keys, how)
    return df.join(
        F.broadcast(df.sparkSession.createDataFrame(head, summary.schema)),
        list(keys),
        how,
    )


def screen(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches for ``keys`` and definite non-matches.

    The keys are broadcast as a blocked Bloom filter (Putze et al., 2007) of at most ``SCREEN_WORDS`` rows,
    regardless of the key count. Rows with equal keys go to the same output, and null is treated as a key value.
    """
    bloom_filter, might_match = _build_bloom_filter(df, keys)
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )


def flag_possible_matches(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` that flags possible matches. This is a single-scan variant of ``screen``."""
    bloom_filter, might_match = _build_bloom_filter(df, keys)
    return (
        df.join(bloom_filter, might_match, "left")
        .withColumn(name, F.col("_word").isNotNull())
        .drop("_word", "_bits")
    )


def _build_bloom_filter(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of ``keys``, one row per word, and the join condition that probes it from ``df``."""
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, F.lit(SCREEN_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.expr("1L"), position)
            for position in bit_positions
        ),
    )
    # Cast the keys to the probe side's types, since the hash depends on the type as well as the value.
    cast_keys = keys.select(
        *(
            F.col(name).try_cast(df.schema.toNullable()[name].dataType)
            for name in keys.columns
        )
    )
    bloom_filter = F.broadcast(
        cast_keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return bloom_filter, (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )


def sparse_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    max_keys: int = MAX_BROADCAST_KEYS,
    size: int | None = None,
) -> DataFrame:
    """Join a large, wide ``df`` to a narrow ``table`` that matches only some of its rows, with minimal shuffling.

    A table of up to ``max_keys`` rows is broadcast. A larger one is first applied as a Bloom filter, so only likely
    matches are shuffled. All rows are shuffled only if the table is too large for the filter. The table is counted
    unless ``size`` gives an upper bound on its row count.
    """
    if how not in SPARSE_JOIN_TYPES:
        raise ValueError(f"how must be one of {SPARSE_JOIN_TYPES}, not {how!r}")
    size = table.count() if size is None else size
    if size <= max_keys:
        return df.join(F.broadcast(table), list(keys), how)
    if size > MAX_SCREENED_KEYS:
        return lookup_join(df, table, keys, how)
    candidate_df, unmatched_df = screen(df, table.select(*keys))
    joined_df = lookup_join(candidate_df, table, keys, how)
    return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df


def filter_by_keys(
    df: DataFrame, keys: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the rows of ``df`` that match any of ``keys``, using ``sparse_join`` if ``df`` is large."""
    if is_small(df):
        return df.join(keys.distinct(), keys.columns, "left_semi")
    return sparse_join(
        df, keys.distinct(), keys.columns, "left_semi", max_keys, size=keys.count()
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each event to the latest version of its key whose ``at`` is at or before the event's.

    Versions must be unique by keys and ``at``. Null keys and null times never match. Both sides are unioned
    into one ordered sequence per key, so the cost is linear in a key's events and versions. If the inputs are
    expensive to compute, pass a cheap DataFrame representative of both as ``like`` to sample for hot keys instead.
    """

    # Versions sort before events with the same timestamp; the hash lets a hot timestamp be split across slices.
    def add_tiebreaker(df: DataFrame) -> DataFrame:
        return df.withColumn("_turn", F.shiftrightunsigned(F.hash("*"), 1))

    payload = F.struct(*(name for name in versions.columns if name not in (*keys, at)))
    valid_versions = versions.dropna(subset=[*keys, at]).select(
        *keys, at, F.lit(-1).alias("_turn"), payload.alias("_version")
    )
    timeline = union_by_name([add_tiebreaker(events), valid_versions])
    timeline_window = SlicedWindow(
        timeline if like is None else add_tiebreaker(like), keys, [at, "_turn"]
    )
    filled_df = timeline_window.annotate(timeline, _match=forward_fill("_version"))
    return filled_df.where("_turn >= 0").select(*events.columns, "_match.*")
