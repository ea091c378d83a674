"""DuckDB SQL for the expected results of the jobs in ``payments``."""

from millrace.plans.change_logs_sql import changes, current_rows_sql
from millrace.plans.streams_sql import CHANGE_MESSAGES, json_integer, json_text

_NEWEST_FIRST = (
    "ORDER BY record_timestamp DESC, record_offset DESC, record_partition DESC"
)

LATEST_PAYMENTS_PER_USER = f"""
SELECT record_value.after.user_id AS user_id, (row_number() OVER (PARTITION BY user_id {_NEWEST_FIRST}))::INT AS rn,
       record_value.after.id AS payment_id, record_value.after.amount AS amount, record_value.op AS op,
       record_partition, record_offset, record_timestamp
FROM payment_changes
QUALIFY rn <= 3
"""

USER_LATEST_PAYMENTS = f"""
SELECT record_value.after.name AS name, amount
FROM user_changes JOIN ({LATEST_PAYMENTS_PER_USER}) ON record_value.after.id = user_id
"""

PAYMENT_MODEL_TESTS = f"""
WITH tests AS (
    SELECT 'latest_payments_per_user' AS model, count(*) AS model_rows,
           unnest(['after.user_id', 'after.amount', '*']) AS column_name,
           unnest([count(*) - count(user_id), count(*) - count(amount), (count(*) = 0)::BIGINT]) AS failures
    FROM ({LATEST_PAYMENTS_PER_USER})
    UNION ALL
    SELECT 'user_latest_payments', count(*), unnest(['name', 'amount', '*']),
           unnest([count(*) - count(name), count(*) - count(amount), (count(*) = 0)::BIGINT])
    FROM ({USER_LATEST_PAYMENTS})
)
SELECT model, column_name, IF(column_name = '*', 'not_empty', 'not_null') AS test_name, failures,
       IF(failures = 0, 'pass', 'fail') AS status, model_rows
FROM tests
"""

CUSTOMER_REPORT = f"""
WITH latest AS (
    SELECT {json_text("after.user_id")} AS user_id, {json_integer("after.amount", "INT")} AS amount
    FROM {CHANGE_MESSAGES} WHERE topic = 'cdc.public.payment'
    QUALIFY row_number() OVER (PARTITION BY user_id {_NEWEST_FIRST}) <= 3
), users AS (
    SELECT {json_text("after.id")} AS user_id, {json_text("after.name")} AS customer_name
    FROM {CHANGE_MESSAGES} WHERE topic = 'cdc.public.user'
)
SELECT customer_name, count(*) AS payments, sum(amount)::BIGINT AS total_amount
FROM users JOIN latest USING (user_id)
GROUP BY customer_name
"""

DISTINCT_CUSTOMERS = (
    f"SELECT DISTINCT name AS customer_name FROM ({USER_LATEST_PAYMENTS})"
)

PAYMENT_SERIES = f"""
SELECT user_id, payment_id, sum(amount)::BIGINT AS amount FROM ({LATEST_PAYMENTS_PER_USER}) GROUP BY ALL
"""

CURRENT_USER_LATEST_PAYMENTS = f"""
SELECT p.user_id, u.name, (row_number() OVER (PARTITION BY u.id ORDER BY p.last_lsn DESC, p.id))::INT AS rn,
       p.id AS payment_id, p.amount
FROM {current_rows_sql("user_changes")} u JOIN {current_rows_sql("payment_changes")} p ON p.user_id = u.id
QUALIFY rn <= 3
"""

PAYMENTS_WITH_USER_AS_OF = f"""
SELECT p.id AS payment_id, p.lsn, p.new_row.user_id AS user_id, p.new_row.amount AS amount, u.lsn AS user_lsn,
       IF(u.op = 'd', NULL, u.new_row.name) AS name, IF(u.op = 'd', NULL, u.new_row.email) AS email
FROM {changes("payment_changes")} p
LEFT JOIN {changes("user_changes")} u ON u.id = p.new_row.user_id AND u.lsn <= p.lsn
WHERE p.op IN ('c', 'r')
QUALIFY row_number() OVER (PARTITION BY p.id, p.lsn ORDER BY u.lsn DESC) = 1
"""

ORPHAN_PAYMENTS = f"""
WITH known AS {changes("user_changes")}, existing AS {current_rows_sql("user_changes")}
SELECT user_id, IF(user_id IN (SELECT id FROM known), 'deleted', 'unknown') AS reason,
       count(*) AS payments, sum(amount)::BIGINT AS total_amount
FROM {current_rows_sql("payment_changes")}
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM existing)
GROUP BY user_id
"""
