"""DuckDB reference queries for the jobs in ``check_reports``, excluding JSON columns, whose format is unspecified."""

_DISTINCT_RESULTS = "(SELECT DISTINCT * FROM check_results)"
_CHECK_KEY = "table_name, column_name, check_name"


def z_score_sql(value: str) -> str:
    """Return SQL for a value's ``baseline``, ``z`` and ``anomaly`` columns over the window named ``history``."""
    return f"""
        avg({value}) OVER history AS baseline,
        IF(min({value}) OVER history = max({value}) OVER history, NULL,
           round(({value} - baseline) / stddev_samp({value}) OVER history, 6)) AS z,
        IF(z IS NULL, {value} != min({value}) OVER history, abs(z) >= 3) AS anomaly
    """


RESULTS_PER_RUN = f"""
SELECT table_name, run_ts, count(*) AS checks, count(*) FILTER (status IN ('fail', 'error')) AS failed
FROM {_DISTINCT_RESULTS} GROUP BY ALL
"""

CHECK_HISTORY = f"""
SELECT {_CHECK_KEY}, count(*) AS executions, count(*) FILTER (status = 'pass') AS passes,
       count(*) FILTER (status = 'fail') AS failures, count(*) FILTER (status = 'error') AS errors,
       min(run_ts) AS first_run, max(run_ts) AS last_run,
       max(status) FILTER (age = 1) AS last_status, max(metric) FILTER (age = 1) AS last_metric
FROM (
    SELECT *, row_number() OVER (PARTITION BY {_CHECK_KEY} ORDER BY run_ts DESC, result_id DESC) AS age
    FROM {_DISTINCT_RESULTS} WHERE run_ts >= '2024-01-24' AND run_ts < '2024-01-31'
)
WHERE age <= 30 GROUP BY ALL
"""

RECENT_FAILURES = f"""
SELECT {_CHECK_KEY}, count(*) OVER w AS bad_results, min(run_ts) OVER w AS first_bad, run_ts AS last_bad, status, message
FROM {_DISTINCT_RESULTS} WHERE run_ts::DATE = '2024-01-30' AND status IN ('fail', 'error')
WINDOW w AS (PARTITION BY {_CHECK_KEY})
QUALIFY row_number() OVER (PARTITION BY {_CHECK_KEY} ORDER BY run_ts DESC, result_id DESC) = 1
"""

METRIC_ANOMALIES = f"""
SELECT result_id, table_name, check_name, metric, {z_score_sql("metric")}
FROM {_DISTINCT_RESULTS} WHERE isfinite(metric)
WINDOW history AS (PARTITION BY {_CHECK_KEY} ORDER BY run_ts, result_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER history = 7
"""

CHECK_INCIDENTS = f"""
SELECT first(result_id ORDER BY place) AS first_result_id, {_CHECK_KEY}, min(run_ts) AS started_at,
       max(run_ts) AS last_bad_at, last(next_ts ORDER BY place) AS resolved_at, count(*) AS bad_results
FROM (
    SELECT *, lead(run_ts) OVER w AS next_ts, row_number() OVER w AS place,
           place - row_number() OVER (PARTITION BY {_CHECK_KEY}, status = 'pass' ORDER BY run_ts, result_id) AS island
    FROM {_DISTINCT_RESULTS} WHERE status IN ('pass', 'fail', 'error')
    WINDOW w AS (PARTITION BY {_CHECK_KEY} ORDER BY run_ts, result_id)
)
WHERE status != 'pass' GROUP BY {_CHECK_KEY}, island
"""
