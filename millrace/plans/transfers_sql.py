"""DuckDB reference queries for the jobs in ``transfers``."""

PAYMENT_RECORDS = """
SELECT record_partition, record_offset, record_timestamp, record_value.op AS op, unnest(record_value.after)
FROM payment_changes
"""

EXPORTED_ORDERS = "SELECT * FROM raw_orders"

COPIED_CHECK_RESULTS = "SELECT * FROM check_results"
