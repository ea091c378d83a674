"""DuckDB reference queries for the final results of the jobs in ``streams``."""

from millrace.plans.change_logs_sql import current_rows_sql
from millrace.plans.model_quality_sql import LATEST_LABELS

CHANGE_MESSAGES = """(
    SELECT *, CASE WHEN json_valid(record_value) THEN
                  CASE WHEN json_type(record_value) = 'OBJECT' THEN record_value::JSON END
              END AS body
    FROM topic_messages WHERE topic IN ('cdc.public.user', 'cdc.public.payment')
)"""


def json_text(path: str, document: str = "body") -> str:
    """Build SQL that extracts the JSON string at ``path``, yielding null for any other type."""
    return f"CASE WHEN json_type({document}, '$.{path}') = 'VARCHAR' THEN {document} ->> '$.{path}' END"


def json_integer(path: str, sql_type: str, document: str = "body") -> str:
    """Build SQL that extracts the JSON integer at ``path``, yielding null for any other type or on overflow."""
    is_integer = f"json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast({document} ->> '$.{path}' AS {sql_type}) END"


PAYMENT_EVENTS = f"""
SELECT topic, record_partition, record_offset, op, {json_integer("source.lsn", "BIGINT")} AS lsn,
       {json_text("id", "image")} AS id, {json_text("user_id", "image")} AS user_id,
       {json_integer("amount", "INT", "image")} AS amount
FROM (
    SELECT *, {json_text("op")} AS op, CASE WHEN op = 'd' THEN body -> 'before' ELSE body -> 'after' END AS image
    FROM {CHANGE_MESSAGES} WHERE topic = 'cdc.public.payment'
)
"""

LANDED_RECORDS = f"""
SELECT topic, record_partition, record_offset, record_timestamp, body IS NOT NULL AS has_envelope,
       {json_text("op")} AS op, {json_integer("source.lsn", "BIGINT")} AS lsn,
       {json_text("before.id")} AS before_id, {json_text("after.id")} AS after_id,
       CASE WHEN topic = 'cdc.public.user' THEN {json_text("after.name")} END AS name,
       CASE WHEN topic = 'cdc.public.payment' THEN {json_integer("after.amount", "INT")} END AS amount
FROM {CHANGE_MESSAGES}
"""

ROW_IMAGES = f"""(
    SELECT *, {json_text("op")} AS op, CASE WHEN op = 'd' THEN body -> 'before' ELSE body -> 'after' END AS image,
           topic = 'cdc.public.payment' AS is_payment,
           CASE WHEN is_payment THEN ['id', 'user_id'] ELSE ['id', 'name', 'email', 'address'] END AS texts
    FROM {CHANGE_MESSAGES}
)"""


def first_violation_sql(
    amount_type: str = "INT", optional_field: str = "", max_length: str = "255"
) -> str:
    """Build a CASE expression that returns the first rule a ``ROW_IMAGES`` row violates, or null if it is valid."""
    field_type = "coalesce(json_type(image, '$.' || name), 'NULL')"
    field_types = f"[{field_type} FOR name IN texts IF name != '{optional_field}' OR {field_type} != 'NULL']"
    return f"""
        CASE WHEN record_value IS NULL THEN 'no_value'
             WHEN body IS NULL THEN 'not_json'
             WHEN op IS NULL OR op NOT IN ('c', 'u', 'd', 'r') THEN 'bad_op'
             WHEN json_type(image) IS DISTINCT FROM 'OBJECT' THEN 'no_image'
             WHEN list_contains({field_types}, 'NULL')
                  OR is_payment AND coalesce(json_type(image, '$.amount'), 'NULL') = 'NULL' THEN 'missing_field'
             WHEN list_distinct({field_types}) != ['VARCHAR']
                  OR is_payment AND {json_integer("amount", amount_type, "image")} IS NULL THEN 'bad_type'
             WHEN list_max([length(image ->> ('$.' || name)) FOR name IN texts]) > {max_length} THEN 'too_long'
        END"""


MESSAGE_ROUTES = f"""
SELECT topic, record_partition, record_offset,
       CASE WHEN reason IS NULL THEN 'validated' ELSE 'dead_letter' END AS route, reason
FROM (SELECT *, {first_violation_sql()} AS reason FROM {ROW_IMAGES})
"""

MERGED_PAYMENTS = f"SELECT * FROM {current_rows_sql('payment_changes')}"

DEDUPLICATED_CHANGES = """
SELECT DISTINCT lsn, op, image.id AS payment_id, image.user_id AS user_id, image.amount AS amount
FROM (
    SELECT record_value.source.lsn AS lsn, record_value.op AS op,
           CASE WHEN op = 'd' THEN record_value.before ELSE record_value.after END AS image
    FROM payment_changes
)
WHERE lsn IS NOT NULL
"""

LATEST_DISTINCT_PAYMENTS = """
SELECT record_value.after.user_id AS user_id,
       (row_number() OVER (
           PARTITION BY user_id ORDER BY record_timestamp DESC, record_offset DESC, record_partition DESC
       ))::INT AS rn,
       record_value.after.id AS payment_id, record_value.after.amount AS amount, record_timestamp
FROM (SELECT DISTINCT * FROM payment_changes)
WHERE user_id IS NOT NULL
QUALIFY rn <= 3
"""

USER_TOTALS = f"""
SELECT u.id AS user_id, u.name, count(p.id) AS payments, coalesce(sum(p.amount), 0)::BIGINT AS total_amount
FROM {current_rows_sql("user_changes")} u LEFT JOIN {current_rows_sql("payment_changes")} p ON p.user_id = u.id
GROUP BY u.id, u.name
"""

COLLECTED_PREDICTIONS = f"""
SELECT DISTINCT prediction_id, model_name, ts, score, prediction, label, labeled_at
FROM predictions LEFT JOIN {LATEST_LABELS} USING (prediction_id)
"""

HOURLY_QUALITY = """
SELECT model_name, date_trunc('hour', ts) AS hour_start, count(*) AS predictions,
       count(*) FILTER (
           coalesce(isnan(amount), true) OR coalesce(isnan(distance_km), true) OR account_age_days IS NULL
           OR txn_count IS NULL OR channel IS NULL OR device IS NULL OR market IS NULL
       ) AS incomplete,
       count(*) FILTER (score IS NULL OR score NOT BETWEEN 0 AND 1) AS bad_scores,
       avg(score) FILTER (score BETWEEN 0 AND 1) AS mean_score
FROM (SELECT DISTINCT * FROM predictions)
GROUP BY ALL
"""

MIRRORED_CELLS = f"""
WITH changes AS (
    SELECT *, topic[12:] AS table_name, {json_text("op")} AS op, {json_integer("source.lsn", "BIGINT")} AS lsn,
           IF(op = 'd', {json_text("before.id")}, {json_text("after.id")}) AS row_id
    FROM (SELECT *, CASE WHEN json_valid(record_value) THEN record_value::JSON END AS body FROM topic_messages)
    WHERE starts_with(topic, 'cdc.public.')
), winners AS (
    FROM changes WHERE op IN ('c', 'u', 'd', 'r') AND row_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, row_id ORDER BY lsn DESC NULLS LAST, record_partition DESC, record_offset DESC) = 1
)
SELECT table_name, row_id, entry.key AS column_name, entry.value ->> '$' AS cell
FROM winners, json_each(body, '$.after') entry WHERE op != 'd' AND entry.type != 'NULL'
"""
