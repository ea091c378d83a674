"""DuckDB SQL for the expected results of the jobs in ``commerce``."""

METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")
STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")


def _cents_to_units(cents: str) -> str:
    return f"(({cents})::DECIMAL(18, 0) * 0.01)::DECIMAL(18, 2)"


_AMOUNTS_BY_METHOD = ", ".join(
    _cents_to_units(f"sum(IF(p.payment_method = '{method}', p.amount, 0))")
    + f" AS {method}_amount"
    for method in METHODS
)

STG_CUSTOMERS = "SELECT * RENAME (id AS customer_id) FROM raw_customers"
STG_ORDERS = "SELECT * RENAME (id AS order_id, user_id AS customer_id) FROM raw_orders"
STG_PAYMENTS = f"SELECT * REPLACE ({_cents_to_units('amount')} AS amount) RENAME (id AS payment_id) FROM raw_payments"

CUSTOMER_ORDERS = """
SELECT user_id AS customer_id, min(order_date) AS first_order, max(order_date) AS most_recent_order,
       count(id) AS number_of_orders
FROM raw_orders GROUP BY user_id
"""

CUSTOMER_PAYMENTS = f"""
SELECT o.user_id AS customer_id, {_cents_to_units("sum(p.amount)")} AS total_amount
FROM raw_payments p LEFT JOIN raw_orders o ON o.id = p.order_id GROUP BY o.user_id
"""

ORDER_PAYMENT_PIVOT = f"""
SELECT order_id, {_AMOUNTS_BY_METHOD}, {_cents_to_units("sum(amount)")} AS total_amount FROM raw_payments p GROUP BY order_id
"""

CUSTOMERS_MART = f"""
SELECT * RENAME (total_amount AS customer_lifetime_value)
FROM ({STG_CUSTOMERS}) LEFT JOIN ({CUSTOMER_ORDERS}) USING (customer_id)
LEFT JOIN ({CUSTOMER_PAYMENTS}) USING (customer_id)
"""

ORDERS_MART = f"""
SELECT * RENAME (total_amount AS amount) FROM ({STG_ORDERS}) LEFT JOIN ({ORDER_PAYMENT_PIVOT}) USING (order_id)
"""


def _data_test_sql(
    model: str, column: str, test_name: str, accepted_values: tuple[str, ...] = ()
) -> str:
    failures_sql = {
        "not_null": f"count(*) - count({column})",
        "unique": f"(SELECT count({column}) FROM (SELECT {column} FROM built_{model} GROUP BY 1 HAVING count(*) > 1))",
        "accepted_values": f"count(DISTINCT {column}) FILTER ({column} NOT IN {accepted_values})",
        "relationships": f"(SELECT count({column}) FROM built_orders ANTI JOIN built_customers USING ({column}))",
    }[test_name]
    return f"SELECT '{model}', '{column}', '{test_name}', {failures_sql}, count(*) FROM built_{model}"


_PRIMARY_KEYS = {
    "stg_customers": "customer_id",
    "stg_orders": "order_id",
    "stg_payments": "payment_id",
    "customers": "customer_id",
    "orders": "order_id",
}
_TESTS = [
    *(
        _data_test_sql(model, key, test_name)
        for model, key in _PRIMARY_KEYS.items()
        for test_name in ("unique", "not_null")
    ),
    *(
        _data_test_sql(model, "status", "accepted_values", STATUSES)
        for model in ("stg_orders", "orders")
    ),
    _data_test_sql("stg_payments", "payment_method", "accepted_values", METHODS),
    *(
        _data_test_sql("orders", column, "not_null")
        for column in ("customer_id", "amount", *(f"{m}_amount" for m in METHODS))
    ),
    _data_test_sql("orders", "customer_id", "relationships"),
]

COMMERCE_TESTS = f"""
WITH built_stg_customers AS ({STG_CUSTOMERS}), built_stg_orders AS ({STG_ORDERS}),
     built_stg_payments AS ({STG_PAYMENTS}), built_customers AS ({CUSTOMERS_MART}), built_orders AS ({ORDERS_MART})
SELECT model, column_name, test_name, failures, IF(failures = 0, 'pass', 'fail') AS status, model_rows
FROM ({" UNION ALL ".join(_TESTS)}) tests (model, column_name, test_name, failures, model_rows)
"""


def _valid_rows_sql(table: str, predicate: str = "true") -> str:
    return f"SELECT * FROM raw_{table} QUALIFY count(id) OVER (PARTITION BY id) = 1 AND ({predicate}) IS NOT FALSE"


GATED_BUILD = f"""
WITH screened_customers AS ({_valid_rows_sql("customers")}),
screened_orders AS ({_valid_rows_sql("orders", f"status IN {STATUSES}")}),
screened_payments AS ({_valid_rows_sql("payments", f"payment_method IN {METHODS}")}),
models AS (
    SELECT attempt, model, max(model_rows) AS model_rows, (count(*) FILTER (failures > 0))::INT AS failed_tests
    FROM (SELECT 1 AS attempt, * FROM ({COMMERCE_TESTS})
          UNION ALL SELECT 2, * FROM ({COMMERCE_TESTS.replace("raw_", "screened_")}))
    GROUP BY ALL
), gated AS (
    SELECT *, model NOT LIKE 'stg%' AND EXISTS (
        FROM models needed
        WHERE needed.attempt = m.attempt AND needed.model LIKE 'stg%' AND needed.failed_tests > 0
          AND (m.model = 'customers' OR needed.model != 'stg_customers')
    ) AS skipped
    FROM models m
)
SELECT attempt, model, CASE WHEN skipped THEN 'skipped' WHEN failed_tests > 0 THEN 'fail' ELSE 'pass' END AS status,
       IF(skipped, NULL, model_rows) AS model_rows, IF(skipped, NULL, failed_tests) AS failed_tests
FROM gated
"""

MART_RECONCILIATION = f"""
SELECT CASE WHEN NOT has_order THEN 'no_order' WHEN k = 0 THEN 'no_customer' WHEN k = 1 THEN 'counted_once'
            ELSE 'counted_repeatedly' END AS bucket,
       count(*) AS payments, {_cents_to_units("sum(cents)")} AS paid, {_cents_to_units("sum(k * cents)")} AS in_mart
FROM (
    SELECT coalesce(amount, 0) AS cents, EXISTS (FROM raw_orders o WHERE o.id = p.order_id) AS has_order,
           (SELECT count(*) FROM raw_orders o JOIN raw_customers c ON c.id = o.user_id WHERE o.id = p.order_id) AS k
    FROM raw_payments p
)
GROUP BY bucket
"""

PAYMENTS_BY_KIND = (
    f"SELECT unnest(['view', 'table', 'external']) AS kind, * FROM ({STG_PAYMENTS})"
)
