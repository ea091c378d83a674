"""DuckDB reference queries for the jobs in ``sheets``."""

from millrace.plans.quality_sql import SHEET_COLUMNS

_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
_TIMEZONE_PATTERN = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
_HYPHENATED_UUID_PATTERN = (
    "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
)
_UUID_PATTERN = rf"(?i)[0-9a-f]{{32}}|{_HYPHENATED_UUID_PATTERN}|\{{{_HYPHENATED_UUID_PATTERN}\}}|urn:uuid:{_HYPHENATED_UUID_PATTERN}"
_CELLS = f"""(
    FROM (SELECT unnest({SHEET_COLUMNS}) AS column_name)
    LEFT JOIN (FROM member_sheet UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE line_no))))
    USING (column_name)
)"""


def _parse_date_sql(cell: str) -> str:
    """Build SQL that parses a cell's leading date, yielding null unless it is valid and after 0001-01-01."""
    date_expr = (
        f"try_strptime({cell}[1:10], ['%Y-%m-%d', '%Y/%m/%d', '%m/%d/%Y'])::DATE"
    )
    return f"IF({date_expr} > DATE '0001-01-01', {date_expr}, NULL)"


def classify_cell_sql(cell: str) -> str:
    """Build a CASE expression that returns the first type a cell matches."""

    def matches(pattern: str) -> str:
        return f"regexp_full_match({cell}, '{pattern}')"

    iso_date = r"\d{4}-\d\d-\d\d"
    slash_date = r"\d{4}/\d\d/\d\d"
    us_date = r"\d\d/\d\d/\d{4}"
    integer = r"[+-]?\d+"
    number = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    hour_minute = r"([01]\d|2[0-3]):[0-5]\d"
    return f"""CASE
        WHEN {cell} IS NULL OR {cell} = '' THEN 'NULL'
        WHEN {matches(hour_minute)} OR {matches(_TIME_PATTERN)} THEN 'TIME'
        WHEN {matches(f"{iso_date}T{_TIME_PATTERN}{_TIMEZONE_PATTERN}")} AND {_parse_date_sql(cell)} IS NOT NULL THEN 'TIMESTAMPZ'
        WHEN {matches(f"({iso_date}[ T]|{slash_date} ){_TIME_PATTERN}")} AND {_parse_date_sql(cell)} IS NOT NULL THEN 'TIMESTAMP'
        WHEN {matches(f"{iso_date}|{slash_date}|{us_date}")} AND {_parse_date_sql(cell)} IS NOT NULL THEN 'DATE'
        WHEN {matches(integer)} AND try_cast({cell} AS INT) IS NOT NULL THEN 'INT'
        WHEN {matches(integer)} AND try_cast({cell} AS BIGINT) IS NOT NULL THEN 'BIGINT'
        WHEN {matches(number)} THEN 'FLOAT'
        WHEN {cell} IN ('true', 'false') THEN 'BOOLEAN'
        WHEN {matches(_UUID_PATTERN)} THEN 'UUID'
        WHEN length({cell}) <= 255 THEN 'VARCHAR(255)'
        ELSE 'TEXT' END"""


def infer_column_types_sql(relation: str, keys: str, threshold: int) -> str:
    """Build a query that derives ``column_type``, ``filled`` and ``misfits`` per group from the ``cell`` column."""
    narrower_types = {
        "TIMESTAMP": ["DATE"],
        "BIGINT": ["INT"],
        "FLOAT": ["INT", "BIGINT"],
    }
    type_names = "TIME TIMESTAMPZ DATE TIMESTAMP INT BIGINT FLOAT BOOLEAN UUID".split()
    match_counts = ", ".join(
        f"count(*) FILTER (class IN {[name, *narrower_types.get(name, [])]})"
        for name in type_names
    )
    return f"""
        SELECT {keys}, {threshold} AS threshold,
               coalesce({type_names}[choice], IF(longest > 255, 'TEXT', 'VARCHAR(255)')) AS column_type,
               filled, coalesce(filled - covered[choice], 0) AS misfits
        FROM (
            SELECT *, list_position([filled > 0 AND n * 100 >= {threshold} * filled FOR n IN covered], true) AS choice
            FROM (
                SELECT {keys}, count(*) FILTER (class != 'NULL') AS filled, max(length(cell)) AS longest,
                       [{match_counts}] AS covered
                FROM (SELECT *, {classify_cell_sql("cell")} AS class FROM {relation}) GROUP BY {keys}
            )
        )"""


TYPE_PROFILE = f"""
SELECT column_name, {classify_cell_sql("cell")} AS cell_type, count(*) AS cells,
       100 * cells / (SELECT count(*) FROM member_sheet) AS percent
FROM {_CELLS} WHERE line_no IS NOT NULL GROUP BY column_name, cell_type
"""

COLUMN_TYPES = " UNION ALL ".join(
    infer_column_types_sql(_CELLS, "column_name", threshold) for threshold in (100, 95)
)

NULL_TOKENS = f"""
SELECT column_name, count(line_no) FILTER (coalesce(cell, '') = '') AS empty_cells,
       count(*) FILTER (lower(cell) = 'null') AS null_tokens, min(line_no) FILTER (lower(cell) = 'null') AS first_line,
       IF(null_tokens > 0, 'fail', 'pass') AS status
FROM {_CELLS} GROUP BY column_name
"""

FORMAT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{rule}' AS rule, count(*) FILTER ({is_valid}) AS valid_cells,
               count(*) FILTER ({name} != '' AND NOT {is_valid}) AS invalid_cells,
               count(*) - valid_cells - invalid_cells AS empty_cells,
               min(line_no) FILTER ({name} != '' AND NOT {is_valid}) AS first_invalid_line
        FROM member_sheet"""
    for name, rule, is_valid in (
        ("is_active", "boolean", "is_active IN ('true', 'false')"),
        ("tier", "enum", "tier IN ('free', 'plus', 'pro')"),
        ("member_ref", "uuid", f"regexp_full_match(member_ref, '{_UUID_PATTERN}')"),
    )
)

NORMALIZED_DATES = rf"""
SELECT line_no, joined_on,
       IF(status = 'valid', {_parse_date_sql("joined_on")} + clock - to_minutes(IF(zone[1] = '-', -1, 1) * minutes), NULL)
           AS joined_at,
       status
FROM (
    SELECT line_no, joined_on, {classify_cell_sql("joined_on")} AS class,
           CASE WHEN class = 'NULL' THEN 'empty' WHEN class IN ('DATE', 'TIMESTAMP', 'TIMESTAMPZ') THEN 'valid'
                ELSE 'invalid' END AS status,
           coalesce(try_cast(regexp_extract(joined_on, '\d\d:\d\d:\d\d(\.\d{{1,6}})?') AS TIME), '00:00') AS clock,
           regexp_extract(joined_on, '[+-]\d\d:\d\d$') AS zone,
           coalesce(try_cast(zone[2:3] AS INT) * 60 + try_cast(zone[5:6] AS INT), 0) AS minutes
    FROM member_sheet
)
"""

NUMBERED_LINES = "SELECT row_number() OVER (ORDER BY line_no) AS id, line_no, member_ref, full_name FROM member_sheet"

TYPED_LINES = f"""
SELECT line_no, IF(bad IS NULL, 'loaded', 'rejected') AS status,
       IF(bad IS NULL, try_cast(age AS INT), NULL) AS age,
       IF(bad IS NULL, try_cast(account_no AS BIGINT), NULL) AS account_no,
       IF(bad IS NULL, try_cast(is_active AS BOOLEAN), NULL) AS is_active,
       IF(bad IS NULL, try_cast(balance AS DOUBLE), NULL) AS balance,
       IF(bad IS NULL, {_parse_date_sql("renewed_on")}, NULL) AS renewed_on, bad AS bad_columns
FROM (
    SELECT *, nullif(concat_ws(',',
        IF({classify_cell_sql("account_no")} IN ('NULL', 'INT', 'BIGINT'), NULL, 'account_no'),
        IF({classify_cell_sql("age")} IN ('NULL', 'INT'), NULL, 'age'),
        IF({classify_cell_sql("balance")} IN ('NULL', 'INT', 'BIGINT', 'FLOAT')
           AND (coalesce(balance, '') = '' OR isfinite(try_cast(balance AS DOUBLE))), NULL, 'balance'),
        IF({classify_cell_sql("is_active")} IN ('NULL', 'BOOLEAN'), NULL, 'is_active'),
        IF({classify_cell_sql("renewed_on")} IN ('NULL', 'DATE'), NULL, 'renewed_on')), '') AS bad
    FROM member_sheet
)
"""
