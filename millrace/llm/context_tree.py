"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), implemented with aggregations and joins.

Each byte is decomposed into eight binary decisions, and the higher-order bits select each decision's tree. A node at
depth d counts the zeros and ones seen after a context of d bytes. Its weighted probability is the mean of its own
Krichevsky-Trofimov estimate and the product of its children's weighted probabilities, a mixture over all prunings.

The trees stay distributed throughout. A node has at most 256 children, so no step has a hot key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.sources.storage import checkpoint_rows

MAX_DEPTH = 6


def byte_log_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Return ``key`` and ``log10_p``, the log probability of each n-gram's last byte given its context and all counts.

    ``ngrams`` has a unique ``key``, which packs ``depth`` context bytes and the next byte as a little-endian integer,
    and ``count``, its frequency in the training data. Unseen n-grams, with count 0, are scored too.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(
            f"depth must lie between 0 and {MAX_DEPTH}, so that a gram fits a long"
        )
    # A node id is its context with the tree id in the high bits, so dropping the lowest byte gives its parent.
    byte = f"(key >> {8 * depth})"
    context = f"(key & {(1 << 8 * depth) - 1}L)"
    decisions = ngrams.selectExpr(
        "key", "count", "explode(sequence(0, 7)) AS place"
    ).selectExpr(
        "key",
        "count",
        f"((({byte} | 256) >> (place + 1)) << {8 * depth}) | {context} AS node",
        f"({byte} >> place) & 1 AS bit",
    )
    nodes = decisions.groupBy("node").agg(
        F.expr("sum(count * (1 - bit)) AS zeros"), F.expr("sum(count * bit) AS ones")
    )
    levels = [
        checkpoint_rows(nodes, "leaves").withColumn("weighted", _log_kt_estimate())
    ]
    for _ in range(depth):
        sums = (F.sum(name).alias(name) for name in ("zeros", "ones", "weighted"))
        nodes = (
            levels[-1]
            .groupBy(F.shiftright("node", 8).alias("node"))
            .agg(*sums)
            .withColumn("own", _log_kt_estimate())
        )
        log_mean = "greatest(own, weighted) + log1p(exp(-abs(own - weighted))) - ln(2) AS weighted"
        levels.append(
            checkpoint_rows(
                nodes.selectExpr("node", "zeros", "ones", log_mean), "nodes"
            )
        )
    predictions = decisions.join(_compute_weighted_predictions(levels[::-1]), "node")
    return predictions.groupBy("key").agg(
        F.expr("sum(log10(IF(bit = 1, p_one, 1 - p_one))) AS log10_p")
    )


def _compute_weighted_predictions(levels: list[DataFrame]) -> DataFrame:
    """Compute ``p_one`` for each leaf as the posterior-weighted sum of the estimates on its path from the root."""
    estimate = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    frontier = levels[0].withColumns({"p_one": F.lit(0.0), "unspent": F.lit(1.0)})
    for children in levels[1:]:
        weight = F.col("unspent") * F.least(
            F.exp(_log_kt_estimate() - F.col("weighted")) / 2, F.lit(1.0)
        )
        parents = frontier.select(
            "node", F.col("p_one") + weight * estimate, F.col("unspent") - weight
        )
        parents = parents.toDF("parent", "p_one", "unspent")
        frontier = children.withColumn("parent", F.shiftright("node", 8)).join(
            parents, "parent"
        )
    return frontier.select(
        "node", (F.col("p_one") + F.col("unspent") * estimate).alias("p_one")
    )


def _log_kt_estimate() -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability of a node's ``zeros`` and ``ones``."""
    zeros, ones = F.col("zeros"), F.col("ones")
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at ``value + 6`` where it is accurate to about 1e-9."""
    shifted = value + 6
    series = (
        1 / 12 - (1 / 360 - 1 / 1260 / (shifted * shifted)) / (shifted * shifted)
    ) / shifted
    rising_factorial = math.prod((value + step for step in range(1, 6)), start=value)
    return (
        (shifted - 0.5) * F.ln(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - F.ln(rising_factorial)
    )
