"""The standard tables and their declared schemas.

An explicit schema avoids a schema inference job, and a type mismatch fails instead of silently changing results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.files import exists
from millrace.sources.storage import read_committed, read_path, table_path

# Row schemas of the two CDC source tables, and the source metadata that the connector adds to each change.
USER_ROW = "id string, name string, email string, address string"
PAYMENT_ROW = "id string, user_id string, amount int"
SOURCE_FIELDS = (
    "version string, connector string, name string, ts_ms bigint, snapshot string, db string, "
    "sequence string, schema string, table string, txId bigint, lsn bigint, xmin bigint"
)
TRANSACTION_FIELDS = "id string, total_order bigint, data_collection_order bigint"

USER_TOPIC = "cdc.public.user"
PAYMENT_TOPIC = "cdc.public.payment"
TOPIC_ROWS = {USER_TOPIC: USER_ROW, PAYMENT_TOPIC: PAYMENT_ROW}
STORED_CHECK_RESULTS = "quality_check_results"

# The names under which upstream jobs write the standard tables.
TABLE_ALIASES = {
    "user_changes": USER_TOPIC,
    "payment_changes": PAYMENT_TOPIC,
    "check_results": STORED_CHECK_RESULTS,
}


def locate(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a table, falling back to its upstream alias if only that path exists."""
    default_path = table_path(folder, name)
    alias_path = table_path(folder, TABLE_ALIASES.get(name, name))
    return (
        alias_path
        if alias_path != default_path
        and exists(spark, alias_path)
        and not exists(spark, default_path)
        else default_path
    )


def read_all_columns(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table resolved by ``locate`` with all the columns in its files. ``name`` may be a glob."""
    return read_path(spark, locate(spark, folder, name))


def envelope_fields(row_schema: str, brief: bool = False) -> str:
    """Return the CDC envelope DDL for a row schema. If ``brief``, include only the fields needed to apply a change."""
    image_fields = f"before struct<{row_schema}>, after struct<{row_schema}>"
    if brief:
        return f"{image_fields}, source struct<lsn bigint, ts_ms bigint>, op string"
    metadata_fields = (
        f"op string, ts_ms bigint, transaction struct<{TRANSACTION_FIELDS}>"
    )
    return f"{image_fields}, source struct<{SOURCE_FIELDS}>, {metadata_fields}"


def change_log_schema(row_schema: str, brief: bool = False) -> str:
    """Return the DDL schema of a landed change log."""
    return (
        "record_offset bigint, record_partition int, record_timestamp bigint, record_key string, "
        f"record_value struct<{envelope_fields(row_schema, brief)}>"
    )


@dataclass(frozen=True)
class Table:
    """A table stored at ``<folder>/<name>.parquet``, as a single file or a directory."""

    name: str
    schema: str

    def path(self, spark: SparkSession, folder: str) -> str:
        """Return the table's path under ``folder``."""
        return locate(spark, folder, self.name)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table with its declared schema."""
        return read_committed(spark, self.path(spark, folder), self.schema)


USER_CHANGES = Table("user_changes", change_log_schema(USER_ROW))
PAYMENT_CHANGES = Table("payment_changes", change_log_schema(PAYMENT_ROW))
MINIMAL_USER_CHANGES = Table(USER_CHANGES.name, change_log_schema(USER_ROW, brief=True))
MINIMAL_PAYMENT_CHANGES = Table(
    PAYMENT_CHANGES.name, change_log_schema(PAYMENT_ROW, brief=True)
)
TOPIC_MESSAGES = Table(
    "topic_messages",
    "record_offset bigint, record_partition int, topic string, record_timestamp bigint, "
    "record_key string, record_value string",
)
# Messages in their binary wire format, and the corresponding schema registry listing.
BROKER_RECORDS = Table(
    "broker_records",
    TOPIC_MESSAGES.schema.replace("record_value string", "record_value binary"),
)
REGISTRY_SCHEMAS = Table(
    "registry_schemas",
    "schema_id bigint, subject string, version int, schema_text string",
)

RAW_CUSTOMERS = Table("raw_customers", "id bigint, first_name string, last_name string")
RAW_ORDERS = Table(
    "raw_orders", "id bigint, user_id bigint, order_date date, status string"
)
RAW_PAYMENTS = Table(
    "raw_payments", "id bigint, order_id bigint, payment_method string, amount int"
)
SHOP_TABLES = (RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS)
SHOP_TABLE_NAMES = tuple(table.name for table in SHOP_TABLES)

UPLOADS = Table(
    "uploads",
    "upload_id bigint, file_name string, content_type string, uploaded_at timestamp_ntz, header_text string",
)
UPLOAD_RECORDS = Table(
    "upload_records", "record_pos bigint, upload_id bigint, record_text string"
)

PREDICTIONS = Table(
    "predictions",
    "prediction_id bigint, model_name string, model_version string, ts timestamp_ntz, user_id string, "
    "amount double, account_age_days int, txn_count int, distance_km double, "
    "channel string, device string, market string, score double, prediction int",
)
NUMERIC_FEATURES = ("amount", "account_age_days", "txn_count", "distance_km")
TEXT_FEATURES = ("channel", "device", "market")
GROUND_TRUTH = Table(
    "ground_truth", "prediction_id bigint, label int, labeled_at timestamp_ntz"
)

CHECK_RESULTS = Table(
    "check_results",
    "result_id bigint, run_ts timestamp_ntz, table_name string, column_name string, check_name string, "
    "status string, metric double, message string, attributes string",
)
