"""DuckDB SQL for the expected results of the jobs in ``features`` that can be compared exactly."""

from millrace.plans.commerce_sql import ORDERS_MART
from millrace.plans.streams_sql import MESSAGE_ROUTES, PAYMENT_EVENTS

RETURN_TRAINING_SET = f"""
WITH mart AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({ORDERS_MART})),
known AS (FROM mart WHERE customer_id IN (SELECT id FROM raw_customers))
SELECT o.order_id, o.customer_id, o.order_date::TIMESTAMP AS ordered_at, o.status = 'returned' AS returned,
       (max(earlier.order_date) + 1)::TIMESTAMP AS valid_from, nullif(count(earlier.row_no), 0) AS orders,
       IF(orders IS NULL, NULL, coalesce(sum(earlier.amount), 0)) AS spent
FROM mart o LEFT JOIN known earlier ON earlier.customer_id = o.customer_id AND earlier.order_date < o.order_date
GROUP BY o.row_no, o.order_id, o.customer_id, o.order_date, o.status
"""

RECENT_ACTIVITY = f"""
WITH made AS MATERIALIZED (
    SELECT id AS payment_id, user_id, amount, record_timestamp AS paid_ms
    FROM ({PAYMENT_EVENTS}) JOIN ({MESSAGE_ROUTES}) USING (topic, record_partition, record_offset)
    JOIN topic_messages USING (topic, record_partition, record_offset)
    WHERE route = 'validated' AND op IN ('c', 'r')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_timestamp, record_partition, record_offset) = 1
)
SELECT p.*, count(*) FILTER (p.paid_ms - e.paid_ms <= 3600000) AS payments_1h,
       count(*) FILTER (p.paid_ms - e.paid_ms <= 86400000) AS payments_24h,
       coalesce(sum(e.amount) FILTER (p.paid_ms - e.paid_ms <= 86400000), 0)::BIGINT AS spent_24h,
       min(p.paid_ms - e.paid_ms) AS gap_ms
FROM made p LEFT JOIN made e ON e.user_id = p.user_id AND e.paid_ms < p.paid_ms
GROUP BY ALL
"""
