"""Conversion of a CDC stream into a retract stream, so that sums can be maintained incrementally.

A record's before image cannot determine what to retract: it may be missing, and the record may be late or replayed.
Instead, the latest change per key is kept in Spark's state store, where each batch reads and writes only its own keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import jvm
from millrace.operators.changelog import CHANGE_ORDER, is_delete, extract_row_changes


def to_retract_stream(
    change_log: DataFrame, fields: Sequence[str], key: str = "id"
) -> DataFrame:
    """Return each batch's net changes to the source table as ``id``, ``sign`` and ``row``.

    ``row`` is a struct of ``fields``: sign -1 retracts its value before the batch, and sign 1 adds its value after
    it. Inserts emit only the addition, and deletes only the retraction. Replays, changes older than the latest one,
    and updates that leave ``fields`` unchanged emit nothing. Summing the signs over all batches yields the live rows.

    This is a streaming aggregation, so hot keys are partially aggregated in each task before the shuffle. Use the
    result with a ``LiveTable``. State never expires, so that a late change cannot restore a deleted row.
    """
    after_image = F.struct(*(F.col("after")[name].alias(name) for name in fields))
    change = F.struct(*CHANGE_ORDER, F.when(~is_delete(), after_image).alias("row"))
    batch_time = F.unix_micros(F.current_timestamp())
    changes = extract_row_changes(change_log, key).select(
        "id", batch_time.alias("batch"), change.alias("change")
    )
    ordering = "orderRows", changes.schema["change"].dataType.json(), len(CHANGE_ORDER)
    greatest_rows = jvm.register_aggregate(
        change_log.sparkSession, "GreatestRows", ordering
    )
    state = changes.groupBy("id").agg(F.expr(f"{greatest_rows}(batch, change) AS kept"))
    # After a restart on a machine whose clock is behind, a stored batch has the latest timestamp. The previous state
    # is then in `kept.inside`, and the current batch goes to `kept.outside`.
    previous = F.when(
        F.col("kept.batch") == batch_time, F.col("kept.outside")
    ).otherwise(F.col("kept.inside"))
    images = state.select(
        "id",
        previous["row"].alias("was"),
        F.greatest("kept.inside", "kept.outside")["row"].alias("now"),
    )
    deltas = images.where("NOT was <=> now").selectExpr(
        "id", "stack(2, -1L, was, 1L, now) AS (sign, row)"
    )
    return deltas.where("row IS NOT NULL")
