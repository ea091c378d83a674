"""Data contract jobs: schema compatibility checks, dead-letter replay, and the end-to-end warehouse pipeline."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.widening import conform_to_schema
from millrace.models import payments
from millrace.models.build import build_models
from millrace.operators.changelog import RECORD_KEY, image_field
from millrace.operators.changelog import use_small_splits
from millrace.operators.frames import union_by_name, union_with_label
from millrace.session import run_concurrently, new_checkpoint_dir
from millrace.sources.catalog import Warehouse
from millrace.sources.registry import (
    RegisteredSchema,
    check_schema_compatibility,
    read_registry,
)
from millrace.sources.tables import (
    BROKER_RECORDS,
    PAYMENT_ROW,
    PAYMENT_TOPIC,
    USER_ROW,
    USER_TOPIC,
    change_log_schema,
)
from millrace.streaming.contracts import ContractedTopic
from millrace.streaming.runner import await_all, topic_source
from millrace.streaming.service_gate import LatencySla, SlaGate
from millrace.streaming.validation import VALIDATED, Contract

ContractVersions = Mapping[str, Sequence[Contract]]

FIRST_VERSIONS = {
    USER_TOPIC: [Contract(USER_ROW)],
    PAYMENT_TOPIC: [Contract(PAYMENT_ROW)],
}
# The version 2 contracts allow strings of any length, users without an email address, and 64-bit amounts.
ALL_VERSIONS = {
    USER_TOPIC: [
        Contract(USER_ROW),
        Contract(USER_ROW, optional=["email"], max_length=None),
    ],
    PAYMENT_TOPIC: [
        Contract(PAYMENT_ROW),
        Contract("id string, user_id string, amount bigint", max_length=None),
    ],
}

_OUTCOME_SCHEMA = "route string, first_reason string, reason string, judged_under int"


def schema_compatibility(
    spark: SparkSession, data_dir: str, registry: str | None = None
) -> DataFrame:
    """Check each registered schema against its previous version and count the messages its consumers cannot read.

    ``registry`` is a schema registry URL or a directory containing ``registry_schemas``. It defaults to ``data_dir``.
    """
    return check_schema_compatibility(
        read_registry(spark, registry or data_dir), BROKER_RECORDS.read(spark, data_dir)
    )


def proposed_schema(
    spark: SparkSession,
    data_dir: str,
    subject: str,
    schema_text: str,
    registry: str | None = None,
) -> DataFrame:
    """Return the ``schema_compatibility`` row for a schema proposed as the next version of its subject."""
    versions = [
        schema
        for schema in read_registry(spark, registry or data_dir)
        if schema.subject == subject
    ]
    proposal = RegisteredSchema(
        subject, versions[-1].version + 1 if versions else 1, None, schema_text
    )
    return check_schema_compatibility(
        [*versions, proposal], BROKER_RECORDS.read(spark, data_dir)
    ).where("schema_id IS NULL")


def dead_letter_replay(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    contracts: ContractVersions = ALL_VERSIONS,
) -> DataFrame:
    """Route messages under the active contracts (initially version 1), then upgrade and replay the dead letters."""
    target_dir = target_dir or new_checkpoint_dir(spark, "routed")
    _route_messages(
        spark,
        data_dir,
        target_dir,
        {topic: versions[:1] for topic, versions in contracts.items()},
    )
    return adopt_contracts(spark, target_dir, contracts)


def adopt_contracts(
    spark: SparkSession, routed_dir: str, contracts: ContractVersions = ALL_VERSIONS
) -> DataFrame:
    """Activate new contract versions, reroute dead letters that are now valid, and return each message's route.

    A second replay picks up any batch that a running stream has routed in the meantime.
    """
    target_schema = StructType.fromDDL(
        f"{change_log_schema('id string, amount bigint', brief=True)}, {_OUTCOME_SCHEMA}"
    )

    def adopt_and_replay(topic: str) -> DataFrame:
        routed_topic = ContractedTopic(spark, routed_dir, topic)
        routed_topic.adopt(contracts[topic])
        routed_topic.replay()
        return conform_to_schema(routed_topic.table().read(), target_schema).select(
            F.lit(topic).alias("topic"),
            *RECORD_KEY,
            "route",
            "first_reason",
            "reason",
            F.when(F.col("route") == VALIDATED, F.col("judged_under")).alias(
                "contract_version"
            ),
            image_field("id").alias("image_id"),
            image_field("amount").alias("amount"),
        )

    return union_by_name(run_concurrently(spark, adopt_and_replay, contracts))


def contract_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    contracts: ContractVersions = FIRST_VERSIONS,
    levels: Mapping[str, LatencySla] | None = None,
) -> DataFrame:
    """Validate and ingest the topics, publish the days that meet the latency SLA, and build the payment models.

    The steps write to ``landing``, ``warehouse`` and ``models`` in ``target_dir``. ``levels`` overrides the SLA per
    topic. Returns the SLA result for each topic and day, with its warehouse and model row counts.
    """
    target_dir = target_dir or new_checkpoint_dir(spark, "contract-flow")
    routed_topics = _route_messages(spark, data_dir, f"{target_dir}/landing", contracts)
    slas = {**dict.fromkeys(contracts, LatencySla()), **(levels or {})}
    gates = {
        topic: SlaGate(spark, f"{target_dir}/warehouse", topic, slas[topic])
        for topic in contracts
    }
    # The topics share a session, so the first to finish must not reset the split size while others are running.
    with use_small_splits(spark):
        run_concurrently(
            spark,
            lambda topic: gates[topic].publish(routed_topics[topic].table()),
            contracts,
        )

    warehouse_dfs = {topic: gate.warehouse.read() for topic, gate in gates.items()}
    records_df = union_with_label(
        {topic: df.select("day") for topic, df in warehouse_dfs.items()}, "topic"
    )
    partial_counts_df = records_df.selectExpr("*", "1 AS stored", "0L AS pairs")
    if {USER_TOPIC, PAYMENT_TOPIC} <= warehouse_dfs.keys():
        logs = {
            "user_log": warehouse_dfs[USER_TOPIC],
            "payment_log": warehouse_dfs[PAYMENT_TOPIC],
        }
        build = build_models(
            payments.LAYERS, logs, Warehouse.at(spark, f"{target_dir}/models", "models")
        )
        pair_counts_df = payments.count_pairs_by_day(
            logs["user_log"], build.models[payments.LATEST_PAYMENTS.name]
        )
        unpivot_expr = f"stack(2, '{USER_TOPIC}', user_day, '{PAYMENT_TOPIC}', payment_day) AS (topic, day)"
        partial_counts_df = union_by_name(
            [partial_counts_df, pair_counts_df.selectExpr(unpivot_expr, "pairs")]
        )
    counts_df = partial_counts_df.groupBy("topic", "day").agg(
        F.expr("sum(stored) warehouse_rows"), F.expr("sum(pairs) model_rows")
    )
    sla_results_df = union_with_label(
        {topic: gate.verdicts.read() for topic, gate in gates.items()}, "topic"
    )
    return sla_results_df.join(counts_df, ["topic", "day"], "left").fillna(
        0, ["warehouse_rows", "model_rows"]
    )


def _route_messages(
    spark: SparkSession, data_dir: str, routed_dir: str, contracts: ContractVersions
) -> dict[str, ContractedTopic]:
    """Activate the contracts and route all available messages in their topics."""
    source = topic_source(spark, data_dir)
    routed_topics = {
        topic: ContractedTopic(spark, routed_dir, topic) for topic in contracts
    }
    for topic, routed_topic in routed_topics.items():
        routed_topic.adopt(contracts[topic])
    await_all(
        *(
            routed_topic.follow(source(re.escape(topic))).start()
            for topic, routed_topic in routed_topics.items()
        )
    )
    return routed_topics
