"""Feature engineering and model training jobs."""

from __future__ import annotations

import json
import logging
import re
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.features.recent_activity import RecentActivity
from millrace.features.store import VALID_FROM, FeatureStore
from millrace.features.training import train_classifier, with_probability
from millrace.features.views import (
    SERVING_ONLY_FEATURES,
    customer_features,
    payer_features,
)
from millrace.functions.times import timestamp_literal
from millrace.models import commerce
from millrace.monitoring.performance import compute_ranking_metrics, with_labels
from millrace.operators.changelog import CREATE, RECORD_KEY, SNAPSHOT
from millrace.operators.frames import melt, union_with_label
from millrace.plans.commerce import stg_orders, stg_payments
from millrace.plans.streams import BATCHES
from millrace.session import run_concurrently, new_checkpoint_dir
from millrace.sources.files import write_text
from millrace.sources.storage import scratch, write_table
from millrace.sources.tables import (
    GROUND_TRUTH,
    NUMERIC_FEATURES,
    PAYMENT_ROW,
    PAYMENT_TOPIC,
    PREDICTIONS,
    RAW_CUSTOMERS,
    TEXT_FEATURES,
)
from millrace.streaming.live_table import LiveTable
from millrace.streaming.runner import replay_topic_source, topic_source
from millrace.streaming.validation import VALIDATED, read_routed, route_topics, validate

log = logging.getLogger(__name__)

CUSTOMER_VIEW = "customer_orders"
PAYER_VIEW = "user_payments"


def feature_store_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the feature store from the order mart and the validated payment topic, and return the served values."""
    store = FeatureStore(spark, store_dir or new_checkpoint_dir(spark, "feature-store"))
    view_builders = {
        CUSTOMER_VIEW: lambda: _build_customer_features(spark, data_dir),
        PAYER_VIEW: lambda: _build_payer_features(
            spark, data_dir, f"{store.folder}/topics"
        ),
    }

    def push_view(view: str) -> DataFrame:
        served_df = store.push(view, view_builders[view]())
        entity_col, _, *feature_cols = served_df.columns
        keyed_df = served_df.withColumn("entity_id", F.col(entity_col).cast("string"))
        value_exprs = {name: F.col(name).cast("double") for name in feature_cols}
        return melt(keyed_df, ["entity_id", VALID_FROM], value_exprs).withColumnRenamed(
            "column_name", "feature"
        )

    return union_with_label(
        dict(
            zip(
                view_builders,
                run_concurrently(spark, push_view, view_builders),
                strict=True,
            )
        ),
        "feature_view",
    )


def live_payment_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    short_hours: int = 1,
    long_hours: int = 24,
    batches: int = BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Maintain payer activity features for each validated payment, by default over the preceding hour and day."""
    store_dir = store_dir or new_checkpoint_dir(spark, "feature-store")
    messages_df = replay_topic_source(spark, data_dir, batches, store_dir)(
        re.escape(PAYMENT_TOPIC)
    )
    activity_dir = f"{store_dir}/live/recent_activity"
    activity = RecentActivity(spark, activity_dir, short_hours, long_hours)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Only validated messages have an envelope, so filtering on op also drops dead letters.
        fields = (
            "record_value.op",
            "record_value.after.*",
            "record_timestamp AS paid_ms",
            *RECORD_KEY,
        )
        with scratch(spark) as materialize:
            payments_df = materialize(batch_df.selectExpr(*fields)).where(
                F.col("op").isin(CREATE, SNAPSHOT)
            )
            activity.apply(
                payments_df.drop("op").withColumnRenamed("id", "payment_id"), batch_id
            )

    return LiveTable(
        validate(messages_df, PAYMENT_ROW),
        activity_dir,
        process_batch,
        activity.has,
        activity.read,
    ).catch_up(interval)


def return_training_set(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Label each order as returned or not, and join point-in-time customer features from before the order date.

    An order without a date has null features.
    """
    store = FeatureStore(spark, store_dir or new_checkpoint_dir(spark, "feature-store"))
    store.push(CUSTOMER_VIEW, _build_customer_features(spark, data_dir))
    labeled_df = stg_orders(spark, data_dir).selectExpr(
        "order_id",
        "customer_id",
        "CAST(order_date AS TIMESTAMP_NTZ) AS ordered_at",
        "status = 'returned' AS returned",
    )
    return store.training_set(CUSTOMER_VIEW, labeled_df, "ordered_at").drop(
        *SERVING_ONLY_FEATURES
    )


def model_retrain(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = "fraud_detection_model",
    cutoff: datetime = datetime(2024, 1, 24),
    penalty: float = 0.005,
) -> DataFrame:
    """Retrain a model on the labeled predictions before ``cutoff``, save it, and score the rest as a holdout set.

    Each run adds a subdirectory to ``model_dir`` with the pipeline, its parameters and its holdout metrics.
    """
    run_dir = f"{model_dir or new_checkpoint_dir(spark, 'model')}/run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    predictions_df = PREDICTIONS.read(spark, data_dir).where(
        F.col("model_name") == model_name
    )
    labels_df = GROUND_TRUTH.read(spark, data_dir)
    columns = ("prediction_id", *NUMERIC_FEATURES, *TEXT_FEATURES)
    train_df = with_labels(
        predictions_df.where(F.col("ts") < timestamp_literal(cutoff)).select(*columns),
        labels_df,
    )
    holdout_df = with_labels(
        predictions_df.where(F.col("ts") >= timestamp_literal(cutoff)).select(*columns),
        labels_df,
        "left",
    )

    model = train_classifier(train_df, NUMERIC_FEATURES, TEXT_FEATURES, penalty)
    model.save(f"{run_dir}/pipeline")
    scored_df = with_probability(PipelineModel.load(f"{run_dir}/pipeline"), holdout_df)
    holdout_scores_df = write_table(
        scored_df.select("prediction_id", "label", "probability"),
        run_dir,
        "held_out_scores",
    )

    metrics_df = compute_ranking_metrics(
        holdout_scores_df.withColumn("model_name", F.lit(model_name)),
        ["model_name"],
        "probability",
    )
    run_metadata = {
        "model_name": model_name,
        "parameters": {
            "cutoff": cutoff.isoformat(),
            "penalty": penalty,
            "features": columns[1:],
        },
        "held_out": next(
            (row.asDict() for row in metrics_df.drop("model_name").collect()), None
        ),
    }
    write_text(
        spark, f"{run_dir}/training_run.json", json.dumps(run_metadata, indent=2)
    )
    log.info("retrained %s: %s", model_name, run_metadata["held_out"])
    return holdout_scores_df


def _build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the order mart for customers present in ``raw_customers``."""
    orders_df = commerce.orders_mart(
        stg_orders(spark, data_dir), stg_payments(spark, data_dir), methods=()
    )
    customer_ids_df = (
        RAW_CUSTOMERS.read(spark, data_dir).selectExpr("id AS customer_id").distinct()
    )
    return customer_features(orders_df).join(customer_ids_df, "customer_id")


def _build_payer_features(
    spark: SparkSession, data_dir: str, routed_dir: str
) -> DataFrame:
    """Route payment messages to ``routed_dir`` and build payer features from those that pass validation."""
    route_topics(
        topic_source(spark, data_dir), {PAYMENT_TOPIC: PAYMENT_ROW}, routed_dir
    )
    return payer_features(
        read_routed(spark, routed_dir, PAYMENT_TOPIC, PAYMENT_ROW).where(
            F.col("route") == VALIDATED
        )
    )
