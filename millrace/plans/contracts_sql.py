"""DuckDB SQL for the expected results of the jobs in ``contracts``."""

from millrace.plans.streams_sql import (
    ROW_IMAGES,
    first_violation_sql,
    json_integer,
    json_text,
)

REPLAYED_MESSAGES = f"""
WITH judged AS (
    SELECT *, {first_violation_sql()} AS first_reason, {first_violation_sql("BIGINT", "email", "NULL")} AS reason FROM {ROW_IMAGES}
)
SELECT topic, record_partition, record_offset, IF(reason IS NULL, 'validated', 'dead_letter') AS route,
       first_reason, reason, CASE WHEN first_reason IS NULL THEN 1 WHEN reason IS NULL THEN 2 END AS contract_version,
       CASE WHEN reason IS NULL THEN {json_text("id", "image")} END AS image_id,
       CASE WHEN reason IS NULL AND is_payment THEN {json_integer("amount", "BIGINT", "image")} END AS amount
FROM judged
"""

WAREHOUSE_DAYS = f"""
WITH messages AS MATERIALIZED (
    SELECT DISTINCT topic, is_payment, record_partition, record_offset, record_timestamp,
           epoch_ms(record_timestamp)::DATE AS day, ({first_violation_sql()}) IS NULL AS is_valid,
           record_timestamp::HUGEINT - {json_integer("source.ts_ms", "BIGINT")} <= 300000 AS is_prompt,
           IF(is_payment, {json_text("after.user_id")}, {json_text("after.id")}) AS user_id
    FROM {ROW_IMAGES}
), days AS (
    SELECT topic, day, count(*) FILTER (is_valid) AS validated, count(*) - validated AS dead_letters,
           count(*) FILTER (is_valid AND is_prompt) AS on_time,
           IF(validated > 0 AND 100 * on_time >= 95 * validated, 'published', 'held') AS status
    FROM messages GROUP BY topic, day
), warehouse AS (
    FROM messages SEMI JOIN (FROM days WHERE status = 'published') USING (topic, day) WHERE is_valid
), latest AS (
    FROM warehouse WHERE is_payment
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY record_timestamp DESC, record_offset DESC, record_partition DESC) <= 3
), uses AS (
    SELECT unnest([u.topic, p.topic]) AS topic, unnest([u.day, p.day]) AS day
    FROM warehouse u JOIN latest p USING (user_id) WHERE NOT u.is_payment
)
SELECT *, IF(status = 'published', validated, 0) AS warehouse_rows,
       (SELECT count(*) FROM uses WHERE uses.topic = days.topic AND uses.day = days.day) AS model_rows
FROM days
"""
