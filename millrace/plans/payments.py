"""Jobs that build, test and report on the payment models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.models import payments
from millrace.models.build import BuildResult, build_models
from millrace.models.payments import LATEST_PAYMENTS, USER_PAYMENTS
from millrace.session import new_checkpoint_dir
from millrace.sources.catalog import Warehouse
from millrace.sources.tables import (
    PAYMENT_CHANGES,
    TOPIC_ROWS,
    USER_CHANGES,
    read_all_columns,
)
from millrace.streaming.landing import land_topics
from millrace.streaming.runner import topic_source


def latest_payments_per_user(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    log_name: str = PAYMENT_CHANGES.name,
) -> DataFrame:
    """Export each user's three latest payment records, with all columns. ``log_name`` may be a glob."""
    sources = {"payment_log": read_all_columns(spark, data_dir, log_name)}
    build = build_models(
        [[LATEST_PAYMENTS]], sources, Warehouse.at(spark, export_dir, "exports")
    )
    return build.models[LATEST_PAYMENTS.name].selectExpr(
        payments.PAYER_ID_COLUMN,
        "rn",
        "record_value.after.id AS payment_id",
        payments.AMOUNT_COLUMN,
        "record_value.op",
        "record_partition",
        "record_offset",
        "record_timestamp",
    )


def user_latest_payments(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Build, test and export both payment models, and return user names with their latest amounts."""
    return _build_from_logs(spark, data_dir, export_dir).models[USER_PAYMENTS.name]


def payment_model_tests(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the data test results for both payment models. With ``strict``, a failed test raises an error."""
    report = _build_from_logs(spark, data_dir, None).report
    if strict:
        report.raise_if_failed()
    return report.to_frame(spark)


def topic_to_customer_report(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Land both topics, build, test and export the payment models, and aggregate the export by customer name."""
    target_dir = target_dir or new_checkpoint_dir(spark, "customer-report")
    landing_dir = f"{target_dir}/landing"
    land_topics(topic_source(spark, data_dir), TOPIC_ROWS, landing_dir)
    change_logs = (
        table.read(spark, landing_dir) for table in (USER_CHANGES, PAYMENT_CHANGES)
    )
    build = _build_payment_models(spark, *change_logs, f"{target_dir}/export")
    return payments.compute_customer_totals(build.models[USER_PAYMENTS.name])


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct customer names for the index page of the customer report."""
    return payments.get_customer_names(
        USER_CHANGES.read(spark, data_dir), PAYMENT_CHANGES.read(spark, data_dir)
    )


def payment_series(
    spark: SparkSession, data_dir: str, count: int = payments.MAX_PAYMENTS_PER_USER
) -> DataFrame:
    """Return the amounts of each user's latest payments for the payment chart."""
    return payments.build_amount_series(PAYMENT_CHANGES.read(spark, data_dir), count)


def current_user_latest_payments(
    spark: SparkSession, data_dir: str, count: int = payments.MAX_PAYMENTS_PER_USER
) -> DataFrame:
    """List each existing user's latest payments, deduplicated by payment ID and excluding deleted payments."""
    user_log = USER_CHANGES.read(spark, data_dir)
    payment_log = PAYMENT_CHANGES.read(spark, data_dir)
    return payments.get_latest_live_payments(user_log, payment_log, count)


def payments_with_user_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to its user's name and email as of the time of the payment."""
    return payments.join_payer_as_of(
        USER_CHANGES.read(spark, data_dir), PAYMENT_CHANGES.read(spark, data_dir)
    )


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the existing payments whose user is deleted or unknown."""
    return payments.summarize_orphan_payments(
        USER_CHANGES.read(spark, data_dir), PAYMENT_CHANGES.read(spark, data_dir)
    )


def _build_from_logs(
    spark: SparkSession, data_dir: str, export_dir: str | None
) -> BuildResult:
    payment_log = read_all_columns(spark, data_dir, PAYMENT_CHANGES.name)
    return _build_payment_models(
        spark, USER_CHANGES.read(spark, data_dir), payment_log, export_dir
    )


def _build_payment_models(
    spark: SparkSession,
    user_log: DataFrame,
    payment_log: DataFrame,
    export_dir: str | None,
) -> BuildResult:
    sources = {"user_log": user_log, "payment_log": payment_log}
    return build_models(
        payments.LAYERS, sources, Warehouse.at(spark, export_dir, "exports")
    )
