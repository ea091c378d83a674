"""Topic validation against versioned data contracts, with dead-letter replay."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.widening import conform_to_schema, cast_by_name, widened
from millrace.sources.evolving_table import EvolvingTable
from millrace.sources.storage import table_path
from millrace.sources.tables import change_log_schema
from millrace.streaming.live_table import LiveTable
from millrace.streaming.validation import (
    DEAD_LETTER,
    VALIDATED,
    Contract,
    with_validation_result,
)

_VALIDATION_RESULT_SCHEMA = "original_text string, first_reason string, reason string, judged_under int, route string"


class ContractedTopic:
    """Stores a topic's messages in one table, partitioned into ``route=validated`` and ``route=dead_letter``.

    Each message is validated against the contract versions in order, starting at 1, until it passes one.
    ``judged_under`` is the last version checked, ``reason`` is the rule it failed in that version, and
    ``first_reason`` is the rule it failed in version 1. The result is therefore the same whether the message arrived
    before or after a version was adopted. Validated messages store their envelope in a schema widened to cover all
    versions; dead letters retain their ``original_text``.
    """

    def __init__(self, spark: SparkSession, folder: str, topic: str) -> None:
        self._spark = spark
        self._path = table_path(folder, topic)

    def table(self) -> EvolvingTable:
        """Open the message table at its latest commit."""
        return EvolvingTable(self._spark, self._path, partition_by="route")

    def follow(self, messages: DataFrame) -> LiveTable:
        """Validate and route a message stream. Versions adopted while it runs apply from the next batch."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            table = self.table()
            raw_messages = batch.withColumnRenamed("record_value", "original_text")
            pending = raw_messages.withColumns(
                {"judged_under": F.lit(0), "route": F.lit(DEAD_LETTER)}
            )
            table.append(
                _revalidate_dead_letters(
                    pending, _get_contract_versions(table), first=1
                ),
                batch_id,
            )

        return LiveTable(
            messages,
            self._path,
            process_batch,
            lambda batch_id: False,
            lambda: self.table().read(),
        )

    def adopt(self, versions: Sequence[Contract]) -> None:
        """Activate any new contract versions and replay the dead letters against them.

        Only stored dead letters are read. A single commit moves the messages that now pass and activates the
        versions, so an interrupted run applies neither. Active versions are immutable.
        """
        table = self.table()
        active_versions = _get_contract_versions(table)
        if any(old != new for old, new in zip(active_versions, versions, strict=False)):
            raise ValueError(
                f"{self._path} was validated under other versions: {active_versions}"
            )
        versions = [*active_versions, *versions[len(active_versions) :]]
        if not versions:
            raise ValueError("a contract has at least one version")
        stale_filter = f"route = '{DEAD_LETTER}' AND judged_under < {len(versions)}"
        if (
            versions != active_versions
            or not table.read().where(stale_filter).isEmpty()
        ):
            details = {"versions": list(map(asdict, versions))}
            table.evolve(
                _schema(versions),
                details,
                stale_filter,
                lambda df: _revalidate_dead_letters(df, versions, first=2),
            )

    def replay(self) -> None:
        """Replay dead letters from batches that were still in flight when the latest version was adopted."""
        self.adopt([])


def _get_contract_versions(table: EvolvingTable) -> list[Contract]:
    return [Contract(**version) for version in table.details.get("versions", ())]


def _schema(versions: Sequence[Contract]) -> StructType:
    return reduce(
        widened,
        (
            StructType.fromDDL(
                f"{change_log_schema(contract.row)}, {_VALIDATION_RESULT_SCHEMA}"
            )
            for contract in versions
        ),
    )


def _revalidate_dead_letters(
    dead_letters: DataFrame, versions: Sequence[Contract], first: int
) -> DataFrame:
    """Validate dead letters against each version they have not been checked against, starting at ``first``.

    Once a message passes, it is not parsed again.
    """
    schema = _schema(versions)
    df = conform_to_schema(dead_letters, schema)
    for version, contract in enumerate(versions[first - 1 :], start=first):
        df = with_validation_result(df, "original_text", contract)
        is_pending = F.expr(f"route = '{DEAD_LETTER}' AND judged_under < {version}")
        envelope = cast_by_name(
            F.col("_envelope"),
            df.schema["_envelope"].dataType,
            schema["record_value"].dataType,
        )
        result_updates = {
            "judged_under": F.lit(version),
            "reason": F.col("_reason"),
            "first_reason": F.coalesce("first_reason", "_reason"),
        }
        valid_updates = {
            "route": F.lit(VALIDATED),
            "record_value": envelope,
            "original_text": F.lit(None),
        }
        column_updates = {
            name: F.when(condition, value).otherwise(F.col(name))
            for condition, updates in (
                (is_pending, result_updates),
                (is_pending & F.isnull("_reason"), valid_updates),
            )
            for name, value in updates.items()
        }
        df = df.withColumns(column_updates).select(*schema.names)
    return df
