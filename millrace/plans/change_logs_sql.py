"""DuckDB reference queries for the jobs in ``change_logs``."""


def changes(log_table: str) -> str:
    """Return SQL for a log's deduplicated changes, with ``recency`` 1 on the latest change for each id."""
    return f"""(
        SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY lsn DESC) AS recency
        FROM (
            SELECT CASE WHEN record_value.op = 'd' THEN record_value.before.id
                        WHEN record_value.op IN ('c', 'r', 'u') THEN record_value.after.id END AS id,
                   record_value.source.lsn AS lsn, record_value.source.ts_ms AS changed_ms, record_value.op AS op,
                   record_value.before AS old_row, record_value.after AS new_row, record_partition, record_offset
            FROM {log_table}
        )
        WHERE id IS NOT NULL AND lsn IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY record_partition DESC, record_offset DESC) = 1
    )"""


def current_rows_sql(log_table: str) -> str:
    """Return SQL for the current snapshot after applying all changes in a log."""
    return f"(SELECT new_row.*, lsn AS last_lsn FROM {changes(log_table)} WHERE recency = 1 AND op != 'd')"


def _select_fields(struct: str, prefix: str, field_names: str) -> str:
    return ", ".join(
        f'record_value."{struct}"."{name}" AS {prefix}{name.lower()}'
        for name in field_names.split()
    )


_ENVELOPE_METADATA = f"""
    {_select_fields("source", "source_", "version connector name ts_ms snapshot db sequence schema table txId lsn xmin")},
    record_value.op AS op, record_value.ts_ms AS ts_ms,
    {_select_fields("transaction", "transaction_", "id total_order data_collection_order")}
"""

FLAT_USER_CHANGES = f"""
SELECT {_select_fields("after", "", "id name email address")}, {_select_fields("before", "before_", "id name email address")},
       {_ENVELOPE_METADATA}
FROM user_changes
"""

FLAT_PAYMENT_CHANGES = f"""
SELECT {_select_fields("before", "before_", "id user_id amount")}, {_select_fields("after", "after_", "id user_id amount")},
       {_ENVELOPE_METADATA}
FROM payment_changes
"""

PAYMENT_AFTER_IMAGES = f"SELECT {_select_fields('after', 'after_', 'id amount user_id')} FROM payment_changes"

USER_RECORD_COUNT = (
    "SELECT count(record_value.after.id) AS user_count FROM user_changes"
)

CURRENT_USERS = f"""
SELECT new_row.*, lsn AS last_lsn, changed_ms, count(*) OVER (PARTITION BY c.id) AS changes
FROM {changes("user_changes")} c
QUALIFY recency = 1 AND op != 'd'
"""

USER_HISTORY = f"""
WITH turns AS (
    SELECT * FROM {changes("user_changes")}
    WINDOW w AS (PARTITION BY id ORDER BY lsn)
    QUALIFY op = 'd' OR coalesce(lag(op) OVER w, 'd') = 'd' OR new_row IS DISTINCT FROM lag(new_row) OVER w
), periods AS (
    SELECT *, lead(lsn) OVER w AS to_lsn, lead(changed_ms) OVER w AS valid_to_ms
    FROM turns WINDOW w AS (PARTITION BY id ORDER BY lsn)
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY lsn))::INT AS version,
       new_row.name AS name, new_row.email AS email, new_row.address AS address,
       lsn AS from_lsn, to_lsn, changed_ms AS valid_from_ms, valid_to_ms
FROM periods WHERE op != 'd'
"""

DUPLICATE_USERS = """
WITH RECURSIVE users AS (
    SELECT unnest(record_value.after) FROM user_changes WHERE record_value.after.id IS NOT NULL
), details AS (
    SELECT DISTINCT id, kind,
           translate(trim(detail, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS detail
    FROM (SELECT id, 1 AS kind, email AS detail FROM users UNION ALL SELECT id, 2, address FROM users)
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM details a JOIN details b USING (kind, detail) WHERE detail != ''
), reached AS (
    SELECT id, id AS other FROM users
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT id, min(other) AS cluster_id FROM reached GROUP BY id)
"""

LANDING_COMPACTION = """
SELECT day, sum(copies)::BIGINT AS input_rows, count(*) AS output_rows, sum(amount)::BIGINT AS total_amount
FROM (
    SELECT epoch_ms(record_timestamp)::DATE AS day, record_partition, record_offset,
           record_value.after.amount AS amount, count(*) AS copies
    FROM payment_changes GROUP BY ALL
)
GROUP BY day
"""


def _erased_user_columns(image: str) -> str:
    pii_fields = (f"{image}.{name}" for name in ("name", "email", "address"))
    redacted_exprs = (
        f"IF({image}.id IN (FROM erased), NULL, {field}) AS {field.replace('.', '_')}"
        for field in pii_fields
    )
    return f"{image}.id AS {image}_id, {', '.join(redacted_exprs)}, NULL::VARCHAR AS {image}_user_id, NULL::INT AS {image}_amount"


def _erased_payment_columns(image: str) -> str:
    return f"{image}.id, NULL, NULL, NULL, IF({image}.user_id IN (FROM erased), NULL, {image}.user_id), {image}.amount"


ERASED_LOGS = f"""
WITH users AS (SELECT record_partition, record_offset, record_value.* FROM user_changes),
payments AS (SELECT record_partition, record_offset, record_value.* FROM payment_changes),
erased AS (
    SELECT IF(op = 'd', before.id, after.id) AS user_id FROM users
    WHERE op IN ('c', 'u', 'd', 'r') AND source.lsn IS NOT NULL AND user_id IS NOT NULL
    GROUP BY user_id HAVING arg_max(op, (source.lsn, record_partition, record_offset)) = 'd'
)
SELECT 'user_changes' AS table_name, record_partition, record_offset, op,
       {_erased_user_columns("before")}, {_erased_user_columns("after")} FROM users
UNION ALL
SELECT 'payment_changes', record_partition, record_offset, op,
       {_erased_payment_columns("before")}, {_erased_payment_columns("after")} FROM payments
"""
