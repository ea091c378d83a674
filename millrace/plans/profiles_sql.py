"""DuckDB SQL for the expected results of the jobs in ``profiles``."""

from collections.abc import Sequence
from itertools import combinations, permutations

from millrace.plans.quality_sql import (
    COLUMNS,
    INTEGER_TYPES,
    SHOP_TABLES,
    is_missing,
    union_all,
)

_NUMERIC_COLUMNS = ("amount", "account_age_days", "txn_count", "distance_km", "score")
_KEY_COLUMNS = (
    "account_no",
    "age",
    "call_time",
    "city",
    "full_name",
    "renewed_on",
    "tier",
)


def _describe_sql(relation: str, columns: Sequence[str]) -> str:
    return "FROM " + union_all(
        f"""SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
                   quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
                   max(x) AS max_value
            FROM (SELECT {name}::DOUBLE AS x FROM {relation})"""
        for name in columns
    )


PREVIEW = """
SELECT (row_number() OVER (ORDER BY id, user_id, order_date, status))::INT AS position, *
FROM raw_orders QUALIFY position <= 5
"""

COMPLETE_ROWS = "SELECT * FROM predictions WHERE " + " AND ".join(
    f"{name} != ''" if data_type == "string" else f"NOT {is_missing(name, data_type)}"
    for name, data_type in COLUMNS["predictions"].items()
)

WITHOUT_PHONE = "SELECT * FROM predictions WHERE channel IS DISTINCT FROM 'phone'"

PAYMENT_SUMMARY = _describe_sql("raw_payments", ("id", "order_id", "amount"))

CLEANED_SUMMARY = _describe_sql(
    f"({COMPLETE_ROWS} AND channel != 'phone')", (*_NUMERIC_COLUMNS, "prediction")
)

SORTED_FINITE_VALUES = "FROM " + union_all(
    f"SELECT '{name}' AS column_name, list_sort(list({name}::DOUBLE)) FROM predictions WHERE isfinite({name}::DOUBLE)"
    for name in _NUMERIC_COLUMNS
)

MISSING_COUNTS = "FROM " + union_all(
    f"SELECT '{name}' AS column_name, count(*) FILTER ({is_missing(name, data_type)}) AS missing FROM predictions"
    for name, data_type in COLUMNS["predictions"].items()
)

DUPLICATE_ROWS = """
SELECT count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM predictions)) AS duplicate_rows
FROM predictions
"""

CATALOG_PROFILE = "FROM " + union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
               count(*) FILTER ({is_missing(name, data_type)}) AS missing, count(*) AS row_count,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows
        FROM {table}"""
    for table in (
        "user_changes",
        "payment_changes",
        *SHOP_TABLES,
        "predictions",
        "ground_truth",
    )
    for position, (name, data_type) in enumerate(COLUMNS[table].items(), start=1)
)

METRICS_TO_DATE = "FROM " + union_all(
    f"""SELECT day, '{name}' AS column_name, count(*) AS row_count, count(x) AS n, n / row_count AS completeness,
               min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, stddev_samp(x) AS std
        FROM (SELECT DISTINCT ts::DATE AS day FROM predictions)
        JOIN (SELECT DISTINCT *, IF(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS x FROM predictions)
          ON ts::DATE <= day
        GROUP BY day"""
    for name in _NUMERIC_COLUMNS
)

_ALL_COLUMN_SETS = union_all(
    f"""SELECT {list(names)} AS names, count(*) AS distinct_values
        FROM (SELECT DISTINCT {", ".join(names)} FROM member_sheet)"""
    for size in range(1, len(_KEY_COLUMNS) + 1)
    for names in combinations(_KEY_COLUMNS, size)
)

CANDIDATE_KEYS = f"""
WITH nearly_unique AS MATERIALIZED (
    FROM {_ALL_COLUMN_SETS}, (SELECT count(*) AS lines FROM member_sheet)
    WHERE lines > 0 AND distinct_values * 10 >= lines * 9
)
SELECT array_to_string(names, ',') AS key_columns, len(names)::INT AS size, distinct_values,
       distinct_values = lines AS is_unique
FROM nearly_unique k
WHERE NOT EXISTS (FROM nearly_unique part WHERE part.names != k.names AND list_has_all(k.names, part.names))
"""

_INTEGER_COLUMNS = [
    (table, name)
    for table in SHOP_TABLES
    for name, data_type in COLUMNS[table].items()
    if data_type in INTEGER_TYPES
]

FOREIGN_KEYS = """
SELECT *, coalesce(child_values > 0 AND shared_values * 10 >= child_values * 9 AND parent_uniqueness >= 0.9, false)
              AS candidate
FROM """ + union_all(
    f"""SELECT '{child}.{child_col}' AS child, '{parent}.{parent_col}' AS parent, count(DISTINCT {child_col}) AS child_values,
               count(DISTINCT {child_col}) FILTER ({child_col} IN (SELECT p.{parent_col} FROM {parent} p)) AS shared_values,
               (SELECT count(DISTINCT p.{parent_col}) / nullif(count(p.{parent_col}), 0) FROM {parent} p) AS parent_uniqueness
        FROM {child}"""
    for (child, child_col), (parent, parent_col) in permutations(_INTEGER_COLUMNS, 2)
    if child != parent
)
