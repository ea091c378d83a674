"""Jobs that build flattened, current-state and history tables from the raw CDC logs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import epoch_ms_to_date
from millrace.models.users import cluster_users
from millrace.operators import changelog
from millrace.operators.frames import union_with_label
from millrace.session import new_checkpoint_dir
from millrace.sources.files import qualify_path
from millrace.sources.storage import replace_partitions, table_path, write_table
from millrace.sources.tables import PAYMENT_CHANGES, USER_CHANGES, read_all_columns

logger = logging.getLogger(__name__)

# Maps each change log to the user id field and the PII fields of its row images.
PII_FIELDS = {
    USER_CHANGES: ("id", ("name", "email", "address")),
    PAYMENT_CHANGES: ("user_id", ("user_id",)),
}
_LISTED_FIELDS = ("id", "name", "email", "address", "user_id", "amount")


def flat_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the user change log to one column per envelope field, leaving after-image columns unprefixed."""
    return changelog.flatten_envelope(
        USER_CHANGES.read(spark, data_dir), prefixes={"after": ""}
    )


def flat_payment_changes(
    spark: SparkSession, data_dir: str, table: str = PAYMENT_CHANGES.name
) -> DataFrame:
    """Flatten the payment change log or an export of it for reporting, with or without the ``record_value`` wrapper."""
    df = read_all_columns(spark, data_dir, table)
    return changelog.flatten_envelope(
        df, root="record_value" if "record_value" in df.columns else None
    )


def payment_after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the id, amount and user id from each payment record's after image."""
    select_exprs = (
        f"record_value.after.{name} AS after_{name}"
        for name in ("id", "amount", "user_id")
    )
    return PAYMENT_CHANGES.read(spark, data_dir).selectExpr(*select_exprs)


def user_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user records whose after image has a non-null id."""
    return USER_CHANGES.read(spark, data_dir).agg(
        F.count("record_value.after.id").alias("user_count")
    )


def current_users(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild and write the current snapshot of the user table from its change log."""
    users_df = changelog.get_current_rows_with_counts(
        changelog.extract_row_changes(USER_CHANGES.read(spark, data_dir))
    )
    return write_table(
        users_df, target_dir or new_checkpoint_dir(spark, "users"), "current_users"
    )


def user_history(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write every version of each user with its validity period (SCD Type 2)."""
    versions_df = changelog.build_row_versions(
        changelog.extract_row_changes(USER_CHANGES.read(spark, data_dir))
    )
    return write_table(
        versions_df, target_dir or new_checkpoint_dir(spark, "users"), "user_history"
    )


def duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user ids linked directly or transitively by a shared email or address."""
    return cluster_users(USER_CHANGES.read(spark, data_dir))


def landing_compaction(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    table: str = PAYMENT_CHANGES.name,
) -> DataFrame:
    """Deduplicate the payment change log into ``<table>_by_day`` and report daily input and output row counts."""
    log_df = read_all_columns(spark, data_dir, table).withColumn(
        "day", epoch_ms_to_date(F.col("record_timestamp"))
    )
    path = table_path(
        target_dir or new_checkpoint_dir(spark, "compacted"), f"{table}_by_day"
    )
    with changelog.use_small_splits(spark):
        compacted_df = replace_partitions(
            changelog.deduplicate_records(log_df, "day"),
            path,
            "day",
            sort_by=changelog.RECORD_KEY,
        )
    input_stats_df = log_df.groupBy("day").agg(F.count("*").alias("input_rows"))
    output_stats_df = compacted_df.groupBy("day").agg(
        F.count("*").alias("output_rows"),
        F.sum("record_value.after.amount").alias("total_amount"),
    )
    return input_stats_df.join(output_stats_df, "day", "left")


def deleted_user_erasure(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rewrite both change logs without the PII of users whose latest change is a delete, and return all records."""
    target_dir = target_dir or new_checkpoint_dir(spark, "erased")
    if qualify_path(spark, target_dir) == qualify_path(spark, data_dir):
        raise ValueError(
            "the logs cannot be rewritten into the folder that they are read from"
        )
    latest_changes_df = changelog.last_changes(
        changelog.extract_row_changes(USER_CHANGES.read(spark, data_dir))
    )
    deleted_users_df = write_table(
        latest_changes_df.where(changelog.is_delete()).select("id"),
        target_dir,
        "erased_users",
    )
    flattened_dfs = {}
    deleted_user_count = deleted_users_df.count()
    for table, (user_key, pii_fields) in PII_FIELDS.items():
        observation = Observation()
        redacted_df = changelog.erase_fields(
            read_all_columns(spark, data_dir, table.name),
            deleted_users_df,
            user_key,
            pii_fields,
        )
        observed_df = redacted_df.observe(
            observation, F.count_if("erased").alias("records")
        )
        written_df = write_table(observed_df.drop("erased"), target_dir, table.name)
        logger.info(
            "erased %d users from %d records of %s",
            deleted_user_count,
            observation.get["records"],
            table.name,
        )
        envelopes_df = written_df.select(
            *changelog.RECORD_KEY,
            "record_value.op",
            "record_value.before",
            "record_value.after",
        )
        flattened_dfs[table.name] = changelog.flatten_envelope(envelopes_df, root=None)
    image_cols = (
        f"{image}_{name}" for image in ("before", "after") for name in _LISTED_FIELDS
    )
    return union_with_label(flattened_dfs, "table_name").select(
        "table_name", *changelog.RECORD_KEY, "op", *image_cols
    )
