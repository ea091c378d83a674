"""DuckDB SQL for the expected results of the jobs in ``drift``."""

from collections.abc import Sequence

_NUMERIC_COLUMNS = ("amount", "account_age_days", "txn_count", "distance_km")
_CATEGORICAL_COLUMNS = ("channel", "device", "market")


def _observations_sql(
    numeric_cols: Sequence[str], categorical_cols: Sequence[str] = ()
) -> str:
    """Return SQL unpivoting both periods to one row per prediction and column, with a finite ``x`` or a ``category``."""
    projections = [
        f"'{name}', IF(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL), NULL::VARCHAR"
        for name in numeric_cols
    ]
    projections += [f"'{name}', NULL, {name}" for name in categorical_cols]
    source_sql = "(SELECT DISTINCT * FROM predictions WHERE ts >= '2024-01-23' AND ts < '2024-01-31')"
    unpivot_sql = " UNION ALL ".join(
        f"SELECT model_name, ts >= '2024-01-30', {projection} FROM {source_sql}"
        for projection in projections
    )
    return f"(FROM ({unpivot_sql}) stacked (model_name, is_current, column_name, x, category))"


def _psi_sql(observations: str, keys: str) -> str:
    return f"""
        WITH ranged AS (
            SELECT *, min(x) FILTER (NOT is_current) OVER w AS lo, max(x) FILTER (NOT is_current) OVER w AS hi
            FROM {observations} WINDOW w AS (PARTITION BY {keys})
        ), binned AS (
            SELECT {keys}, is_current, coalesce(category, CASE
                WHEN x IS NULL THEN NULL WHEN lo IS NULL OR lo = hi THEN x + 0 WHEN x < lo THEN -1 WHEN x > hi THEN 10
                ELSE least(floor(10 * (x - lo) / (hi - lo)), 9) + 0 END::VARCHAR) AS bin
            FROM ranged
        ), shares AS (
            SELECT {keys}, count(bin) FILTER (NOT is_current) AS r, count(bin) FILTER (is_current) AS c,
                   greatest(r / sum(r) OVER w, 1e-4) AS q, greatest(c / sum(c) OVER w, 1e-4) AS p
            FROM binned GROUP BY {keys}, bin WINDOW w AS (PARTITION BY {keys})
        )
        SELECT {keys}, sum(r)::BIGINT AS reference_n, sum(c)::BIGINT AS current_n,
               IF(reference_n > 0 AND current_n > 0, sum((p - q) * ln(p / q)), NULL) AS psi
        FROM shares GROUP BY {keys}
    """


COLUMN_DRIFT = f"""
SELECT *, coalesce(psi >= 0.1, false) AS drifted
FROM ({_psi_sql(_observations_sql(_NUMERIC_COLUMNS, _CATEGORICAL_COLUMNS), "model_name, column_name")})
"""

DATASET_DRIFT = f"""
SELECT model_name, count(psi)::INT AS columns_scored, (count(*) FILTER (drifted))::INT AS columns_drifted,
       columns_drifted / nullif(columns_scored, 0) AS drift_share,
       coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (drifted), '') AS drifted_columns,
       coalesce(drift_share >= 0.3, false) AS alert
FROM ({COLUMN_DRIFT}) GROUP BY model_name
"""

PREDICTION_DRIFT = f"""
SELECT *, coalesce(psi >= 0.15, false) AS alert FROM ({_psi_sql(_observations_sql(["score"]), "model_name")})
"""

_SCORES_PER_RUN = """(
    SELECT runs.*, ts >= as_of - INTERVAL 1 DAY AS is_current, score AS x, NULL::VARCHAR AS category
    FROM (
        SELECT model_name,
               unnest(generate_series(TIMESTAMP '2024-01-09', TIMESTAMP '2024-02-01', INTERVAL 4 HOUR)) AS as_of
        FROM (SELECT DISTINCT model_name FROM predictions)
    ) runs
    LEFT JOIN (SELECT DISTINCT * FROM predictions WHERE isfinite(score)) p
      ON p.model_name = runs.model_name AND ts >= as_of - INTERVAL 8 DAY AND ts < as_of
)"""

DRIFT_HISTORY = f"""
SELECT *, coalesce(psi >= 0.15, false) AS alert FROM ({_psi_sql(_SCORES_PER_RUN, "model_name, as_of")})
"""

NUMERIC_DRIFT_DISTANCE = f"""
WITH steps AS (
    SELECT model_name, column_name, lead(x) OVER up_to - x AS width,
           count(x) FILTER (NOT is_current) OVER whole AS reference_n,
           count(x) FILTER (is_current) OVER whole AS current_n,
           abs(count(x) FILTER (NOT is_current) OVER up_to / nullif(reference_n, 0)
               - count(x) FILTER (is_current) OVER up_to / nullif(current_n, 0)) AS gap
    FROM {_observations_sql([*_NUMERIC_COLUMNS, "score"])}
    WINDOW whole AS (PARTITION BY model_name, column_name), up_to AS (PARTITION BY model_name, column_name ORDER BY x)
)
SELECT model_name, column_name, reference_n, current_n, max(gap) AS ks, sum(gap * coalesce(width, 0)) AS wasserstein
FROM steps GROUP BY ALL
"""
