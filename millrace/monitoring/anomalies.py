"""Z-score anomaly detection against a metric's recent history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_LENGTH = 7
Z_SCORE_THRESHOLD = 3.0


def with_z_score(
    df: DataFrame, value_col: str, history_length: int, threshold: float
) -> DataFrame:
    """Replace the ``history`` array with ``baseline``, ``z`` and ``anomaly``, keeping only rows with a full history.

    ``z`` is the number of sample standard deviations from the mean. If the history is constant, ``z`` is null and
    any different value is flagged as an anomaly.
    """
    if history_length < 2:
        raise ValueError("a deviation needs a history of at least two values")
    history_items = [f"history[{index}]" for index in range(history_length)]
    sum_of_squares = " + ".join(f"pow({item} - baseline, 2)" for item in history_items)
    is_constant = "array_min(history) = array_max(history)"
    z_score = f"round(try_divide({value_col} - baseline, sqrt(({sum_of_squares}) / {history_length - 1})), 6)"
    return (
        df.where(F.size("history") == history_length)
        .withColumn(
            "baseline", F.expr(f"({' + '.join(history_items)}) / {history_length}")
        )
        .withColumn("z", F.expr(f"IF({is_constant}, NULL, {z_score})"))
        .withColumn(
            "anomaly",
            F.expr(
                f"coalesce(abs(z) >= {float(threshold)}D, {value_col} != history[0])"
            ),
        )
        .drop("history")
    )
