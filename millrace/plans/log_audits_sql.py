"""DuckDB SQL for the expected results of the jobs in ``log_audits``, including exact baselines for their estimates."""

from millrace.plans.change_logs_sql import changes
from millrace.plans.check_reports_sql import z_score_sql
from millrace.plans.streams_sql import CHANGE_MESSAGES

_COLUMNS = "record_partition, record_offset, record_timestamp, record_value.source.ts_ms AS commit_ms"
_RECORDS = f"""(
    SELECT 'user_changes' AS table_name, {_COLUMNS} FROM user_changes
    UNION ALL SELECT 'payment_changes', {_COLUMNS} FROM payment_changes
)"""


def _hourly_spine_sql(first_hour: str, last_hour: str) -> str:
    return f"""(
        SELECT table_name, unnest(generate_series(TIMESTAMP '{first_hour}', TIMESTAMP '{last_hour}', INTERVAL 1 HOUR)) AS hour
        FROM (VALUES ('user_changes'), ('payment_changes')) logs (table_name)
    )"""


OFFSET_AUDIT = f"""
SELECT table_name, record_partition, sum(copies)::BIGINT AS records, records - count(*) AS replays,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset, count(*) FILTER (gap > 0) AS gaps,
       sum(gap)::BIGINT AS missing, max(gap) AS longest_gap, count(*) FILTER (backwards) AS out_of_order
FROM (
    SELECT *, coalesce(record_offset - lag(record_offset) OVER w - 1, 0) AS gap,
           record_timestamp < lag(record_timestamp) OVER w AS backwards
    FROM (SELECT *, count(*) AS copies FROM {_RECORDS} GROUP BY ALL)
    WINDOW w AS (PARTITION BY table_name, record_partition ORDER BY record_offset)
)
GROUP BY table_name, record_partition
"""

CHAIN_AUDIT = f"""
SELECT id AS payment_id, lsn, op,
       CASE WHEN op IN ('u', 'd') AND NOT existed THEN 'no_row'
            WHEN op = 'c' AND existed THEN 'double_create'
            WHEN op IN ('u', 'd') AND old_row IS NOT NULL AND old_row IS DISTINCT FROM last_row THEN 'stale_before'
       END AS finding,
       previous_lsn
FROM (
    SELECT *, coalesce(lag(op) OVER w != 'd', false) AS existed, lag(new_row) OVER w AS last_row,
           lag(lsn) OVER w AS previous_lsn
    FROM {changes("payment_changes")} WINDOW w AS (PARTITION BY id ORDER BY lsn)
)
WHERE finding IS NOT NULL
"""

TOPIC_SCHEMA_DRIFT = f"""
WITH fields AS (
    SELECT topic, record_timestamp, entry.key AS field,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string' WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN 'number' ELSE lower(entry.type) END AS kind
    FROM (SELECT DISTINCT * FROM {CHANGE_MESSAGES} WHERE json_type(body, '$.after') = 'OBJECT') m,
         json_each(m.body, '$.after') entry
)
SELECT topic, field, kind AS json_type, count(*) AS messages, min(record_timestamp) AS first_ms,
       max(record_timestamp) AS last_ms,
       list_contains(IF(topic = 'cdc.public.user', ['string id', 'string name', 'string email', 'string address'],
                        ['string id', 'string user_id', 'number amount']), kind || ' ' || field) AS declared
FROM fields GROUP BY topic, field, kind
"""

SLA_CHECK = f"""
SELECT h.table_name, hour AS as_of, epoch_ms(hour) - max(record_timestamp) AS staleness_ms,
       count(*) FILTER (record_timestamp >= epoch_ms(hour) - 86400000) AS records_24h,
       coalesce(staleness_ms <= 3600000, false) AS fresh, records_24h >= 100 AS enough,
       IF(fresh AND enough, 'pass', 'fail') AS status
FROM {_hourly_spine_sql("2024-01-02", "2024-02-01")} h
LEFT JOIN (SELECT DISTINCT * FROM {_RECORDS}) r ON r.table_name = h.table_name AND record_timestamp < epoch_ms(hour)
GROUP BY h.table_name, hour
"""

SLA_GATED_PUBLISH = f"""
SELECT epoch_ms(commit_ms)::DATE AS day, count(*) AS records,
       count(*) FILTER (record_timestamp - commit_ms <= 300000) AS on_time,
       max(record_timestamp - commit_ms) AS max_lag_ms,
       IF(on_time * 100 >= records * 95, 'published', 'held') AS status,
       IF(status = 'published', records, 0) AS warehouse_rows
FROM (SELECT DISTINCT * FROM {_RECORDS})
WHERE table_name = 'payment_changes' AND commit_ms IS NOT NULL GROUP BY day
"""

VOLUME_ANOMALIES = f"""
SELECT table_name, hour AS hour_start, records, {z_score_sql("records")}
FROM (
    SELECT h.table_name, hour, count(record_offset) AS records
    FROM {_hourly_spine_sql("2024-01-01", "2024-01-31 23:00:00")} h
    LEFT JOIN (SELECT DISTINCT * FROM {_RECORDS}) r
      ON r.table_name = h.table_name AND date_trunc('hour', epoch_ms(record_timestamp)) = hour
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY table_name, hour(hour) ORDER BY hour ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY hour >= '2024-01-08'
"""

SORTED_LAGS = f"""
SELECT table_name, epoch_ms(commit_ms)::DATE AS day, list_sort(list(record_timestamp - commit_ms)) AS lags
FROM {_RECORDS} WHERE commit_ms IS NOT NULL GROUP BY ALL
"""

EXACT_ACTIVE_PAYERS = """
WITH paid AS (
    SELECT epoch_ms(record_value.source.ts_ms)::DATE AS day, record_value.after.user_id AS user_id
    FROM payment_changes WHERE record_value.op = 'c' AND day IS NOT NULL AND user_id IS NOT NULL
)
SELECT day, count(*) AS records, count(DISTINCT user_id) AS payers_day,
       (SELECT count(DISTINCT user_id) FROM paid p WHERE p.day BETWEEN d.day - 6 AND d.day) AS payers_week,
       (SELECT count(DISTINCT user_id) FROM paid p WHERE p.day <= d.day) AS payers_to_date
FROM paid d GROUP BY day
"""

RECORDS_PER_PAYER = """
SELECT record_value.after.user_id AS user_id, count(*) AS records
FROM payment_changes WHERE user_id IS NOT NULL GROUP BY user_id
"""
