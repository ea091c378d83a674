"""DuckDB SQL for the expected results of the jobs in ``quality``, excluding free-text columns."""

from collections.abc import Iterable
from itertools import combinations

from millrace.plans.commerce_sql import METHODS, STATUSES

SHEET_COLUMNS = (
    "member_ref full_name age city country tier is_active balance account_no visits joined_on renewed_on "
    "last_seen call_time remark spare"
).split()
_LOG_COLUMNS = {
    "record_offset": "bigint",
    "record_partition": "int",
    "record_timestamp": "bigint",
    "record_key": "string",
    "record_value": "struct",
}
COLUMNS = {
    "raw_customers": {"id": "bigint", "first_name": "string", "last_name": "string"},
    "raw_orders": {
        "id": "bigint",
        "user_id": "bigint",
        "order_date": "date",
        "status": "string",
    },
    "raw_payments": {
        "id": "bigint",
        "order_id": "bigint",
        "payment_method": "string",
        "amount": "int",
    },
    "predictions": {
        "prediction_id": "bigint",
        "model_name": "string",
        "model_version": "string",
        "ts": "timestamp",
        "user_id": "string",
        "amount": "double",
        "account_age_days": "int",
        "txn_count": "int",
        "distance_km": "double",
        "channel": "string",
        "device": "string",
        "market": "string",
        "score": "double",
        "prediction": "int",
    },
    "ground_truth": {
        "prediction_id": "bigint",
        "label": "int",
        "labeled_at": "timestamp",
    },
    "member_sheet": {"line_no": "bigint", **dict.fromkeys(SHEET_COLUMNS, "string")},
    "user_changes": _LOG_COLUMNS,
    "payment_changes": _LOG_COLUMNS,
}
SHOP_TABLES = ("raw_customers", "raw_orders", "raw_payments")
INTEGER_TYPES = ("int", "bigint")


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries into a single UNION ALL subquery."""
    return "(" + " UNION ALL ".join(f"({query})" for query in queries) + ")"


def is_missing(column: str, data_type: str) -> str:
    """Return a SQL predicate that matches nulls and, for double columns, NaNs."""
    return (
        f"coalesce(isnan({column}), true)"
        if data_type == "double"
        else f"({column} IS NULL)"
    )


def _status_sql(condition: str) -> str:
    return f"CASE WHEN {condition} THEN 'pass' WHEN NOT ({condition}) THEN 'fail' ELSE 'skipped' END AS status"


def _ratio_sql(table: str, condition: str, is_applicable: bool = True) -> str:
    return (
        f"(SELECT avg(({condition})::INT) FROM {table})"
        if is_applicable
        else "NULL::DOUBLE"
    )


def _entropy_sql(table: str, column: str) -> str:
    probabilities_sql = f"SELECT count(*) / sum(count(*)) OVER () AS p FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"
    return f"(SELECT abs(round(sum(p * ln(p)), 6)) FROM ({probabilities_sql}))"


def _mutual_information_sql(table: str, col_a: str, col_b: str) -> str:
    return f"""(
        SELECT abs(round(sum(c / n * ln(c * n / (ca * cb))), 6))
        FROM (
            SELECT count(*) AS c, sum(c) OVER () AS n, sum(c) OVER (PARTITION BY {col_a}) AS ca,
                   sum(c) OVER (PARTITION BY {col_b}) AS cb
            FROM {table} WHERE {col_a} IS NOT NULL AND {col_b} IS NOT NULL GROUP BY {col_a}, {col_b}
        )
    )"""


def _column_ratios_sql(
    condition: str, data_types: tuple[str, ...] | None = None
) -> str:
    metrics_sql = union_all(
        f"SELECT '{name}' AS column_name, "
        f"{_ratio_sql('predictions', condition.format(name), data_types is None or data_type in data_types)} AS metric"
        for name, data_type in COLUMNS["predictions"].items()
    )
    return f"SELECT *, {_status_sql('metric = 1')} FROM {metrics_sql}"


NULL_FIELDS = "FROM " + union_all(
    f"""SELECT '{table}' AS table_name, 'after.{field}' AS field, record_partition, record_offset, record_value.op AS op
        FROM {table} WHERE record_value.after.{field} IS NULL"""
    for table, fields in (
        ("user_changes", ("id", "name")),
        ("payment_changes", ("user_id", "amount")),
    )
    for field in fields
)

DUPLICATE_IDS = "FROM " + union_all(
    f"SELECT '{table}' AS table_name, id, count(id) AS occurrences FROM {table} GROUP BY id HAVING occurrences > 1"
    for table in SHOP_TABLES
)

INVALID_VALUES = "FROM " + union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {name} AS bad_value, count(*) AS occurrences
        FROM {table} WHERE {name} NOT IN {accepted_values} GROUP BY {name}"""
    for table, name, accepted_values in (
        ("raw_orders", "status", STATUSES),
        ("raw_payments", "payment_method", METHODS),
    )
)

ORPHAN_ROWS = "FROM " + union_all(
    f"""SELECT '{child}' AS table_name, id, {foreign_key} AS missing_key FROM {child} c
        WHERE {foreign_key} IS NOT NULL AND NOT EXISTS (FROM {parent} p WHERE p.id = c.{foreign_key})"""
    for child, foreign_key, parent in (
        ("raw_orders", "user_id", "raw_customers"),
        ("raw_payments", "order_id", "raw_orders"),
    )
)

EMPTY_TABLES = "FROM " + union_all(
    f"SELECT '{table}' AS table_name, count(*) AS records, {_status_sql('records > 0')} FROM {table}"
    for table in SHOP_TABLES
)

PAYMENT_SUITE = f"""
SELECT *, {_status_sql("IF(check_name = 'amount_mean', metric BETWEEN 0 AND 100, metric = 1)")}
FROM (
    SELECT unnest(['amount_exists', 'currency_exists', 'user_complete', 'amount_range', 'id_pattern', 'amount_mean'])
               AS check_name,
           unnest([1, 0, avg((user_id IS NOT NULL)::INT), avg((amount BETWEEN 0 AND 100)::INT),
                   avg(regexp_full_match(id, '[0-9a-f]{{32}}')::INT), avg(amount)]) AS metric
    FROM (SELECT unnest(record_value.after) FROM payment_changes WHERE record_value.after IS NOT NULL)
)
"""

COLUMN_COMPLETENESS = _column_ratios_sql("{} IS NOT NULL")
COLUMN_RANGES = _column_ratios_sql(
    "{0} BETWEEN 0 AND 100 AND NOT isnan({0}::DOUBLE)", (*INTEGER_TYPES, "double")
)
COLUMN_PATTERNS = _column_ratios_sql("regexp_full_match({}, '[a-z]+')", ("string",))

EXACT_DISTINCT_CELLS = "FROM " + union_all(
    f"SELECT '{name}' AS column_name, count({name}) AS non_null, count(DISTINCT {name}) AS exact FROM member_sheet"
    for name in COLUMNS["member_sheet"]
)

CARDINALITIES = "FROM " + union_all(
    f"""SELECT '{name}' AS column_name, count(DISTINCT {name}) AS distinct_values,
               {_status_sql("distinct_values BETWEEN 1 AND 10")} FROM predictions"""
    for name in COLUMNS["predictions"]
)

ENTROPIES = f"SELECT *, {_status_sql('entropy BETWEEN 0.9 AND 1.1')} FROM " + union_all(
    f"""SELECT '{name}' AS column_name, count({name}) AS n, count(DISTINCT {name}) AS distinct_values,
               {_entropy_sql("member_sheet", name)} AS entropy FROM member_sheet"""
    for name in SHEET_COLUMNS
)

MUTUAL_INFORMATION = f"SELECT *, {_status_sql('mutual_information >= 0.1')} FROM " + union_all(
    f"""SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count({col_a}) FILTER ({col_b} IS NOT NULL) AS n,
               {_mutual_information_sql("predictions", col_a, col_b)} AS mutual_information FROM predictions"""
    for col_a, col_b in combinations(
        "channel device market model_name model_version prediction txn_count user_id".split(),
        2,
    )
)

CORRELATIONS = f"SELECT *, {_status_sql('correlation >= 0.1')} FROM " + union_all(
    f"""SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS n,
               IF(count(DISTINCT {col_a}) > 1 AND count(DISTINCT {col_b}) > 1, round(corr({col_a}, {col_b}), 6), NULL) AS correlation
        FROM predictions WHERE isfinite({col_a}::DOUBLE) AND isfinite({col_b}::DOUBLE)"""
    for col_a, col_b in combinations(
        "account_age_days amount distance_km prediction score txn_count".split(), 2
    )
)


def _standard_suite_queries(table: str) -> Iterable[str]:
    checks = []
    for name, data_type in COLUMNS[table].items():
        checks += [
            (name, "completeness", _ratio_sql(table, f"{name} IS NOT NULL"), "= 1"),
            (
                name,
                "uniqueness",
                f"(SELECT count(DISTINCT {name}) / nullif(count({name}), 0) FROM {table})",
                ">= 0.9",
            ),
            (
                name,
                "range",
                _ratio_sql(
                    table, f"{name} BETWEEN 0 AND 100", data_type in INTEGER_TYPES
                ),
                "= 1",
            ),
            (name, "entropy", _entropy_sql(table, name), "BETWEEN 0.9 AND 1.1"),
        ]
    for col_a, col_b in combinations(COLUMNS[table], 2):
        checks.append(
            (
                f"{col_a},{col_b}",
                "mutual_information",
                _mutual_information_sql(table, col_a, col_b),
                ">= 0.1",
            )
        )
    for column, check, metric, bound in checks:
        yield f"SELECT '{table}', '{column}', '{check}', m, {_status_sql(f'm {bound}')} FROM (SELECT {metric} AS m)"


STANDARD_SUITE = f"""
SELECT 'raw_refunds' AS table_name, '*' AS column_name, 'read' AS check_name, NULL::DOUBLE AS metric, 'error' AS status
UNION ALL FROM {union_all(query for table in SHOP_TABLES for query in _standard_suite_queries(table))}
"""


def _expectations(table: str, column: str, data_type: str) -> str:
    not_missing = f"NOT {is_missing(column, data_type)}"
    counts = [
        ("1", "0"),
        ("count(*)", f"count(*) FILTER (NOT {not_missing})"),
        ("NULL", "NULL"),
        ("NULL", "NULL"),
    ]
    if data_type in (*INTEGER_TYPES, "double"):
        counts[2] = (
            f"count(*) FILTER ({not_missing})",
            f"count(*) FILTER ({not_missing} AND {column} NOT BETWEEN 0 AND 100)",
        )
    if data_type == "string":
        counts[3] = (
            f"count({column})",
            f"count(*) FILTER (NOT regexp_full_match({column}, '[a-z]+'))",
        )
    evaluated, unexpected = (", ".join(exprs) for exprs in zip(*counts, strict=True))
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name,
               unnest(['exists', 'not_null', 'range', 'regex']) AS check_name,
               unnest([{evaluated}]) AS evaluated, unnest([{unexpected}]) AS unexpected
        FROM {table}"""


EXPECTATIONS = f"SELECT *, {_status_sql('unexpected = 0')} FROM " + union_all(
    _expectations(table, *column)
    for table in (*SHOP_TABLES, "predictions")
    for column in COLUMNS[table].items()
)

TABLE_COMPLETENESS = f"""
SELECT table_name, row_count, len(filled)::INT AS columns_checked,
       len([n FOR n IN filled IF n < row_count])::INT AS columns_failed,
       list_min(filled) / nullif(row_count, 0) AS min_completeness, {_status_sql("min_completeness = 1")}
FROM """ + union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               [{", ".join(f"count({name})" for name in COLUMNS[table])}] AS filled FROM {table}"""
    for table in (*SHOP_TABLES, "member_sheet", "predictions", "ground_truth")
)
