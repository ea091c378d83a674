"""DuckDB SQL for the expected results of the jobs in ``monitors`` that produce exact output."""

FRESHNESS_BREACHES = """
SELECT topic, last_ms, last_ms + 3600000 AS breach_ms,
       lead(last_ms) OVER (PARTITION BY topic ORDER BY last_ms) AS recovered_ms,
       IF(recovered_ms IS NULL, 'open', 'recovered') AS status,
       coalesce(recovered_ms, max(last_ms) OVER ()) - last_ms AS silent_ms
FROM (SELECT DISTINCT topic, record_timestamp AS last_ms FROM topic_messages)
QUALIFY silent_ms > 3600000
"""
