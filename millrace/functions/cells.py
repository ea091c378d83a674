"""Type inference and strict casting for string cells.

Spark's built-in casts are lenient: they parse " 1 " as a number, "yes" as true and "2022" as a date. Here a cell has a
type only if its entire untrimmed value matches one of the formats below. The functions take and return SQL strings.
"""

from __future__ import annotations

import re

from millrace.functions.sql_text import matches_pattern

# Inferred cell types. All except NULL are also column types.
NULL = "NULL"
TIME = "TIME"
TIMESTAMPZ = "TIMESTAMPZ"
TIMESTAMP = "TIMESTAMP"
DATE = "DATE"
INT = "INT"
BIGINT = "BIGINT"
FLOAT = "FLOAT"
BOOLEAN = "BOOLEAN"
UUID = "UUID"
VARCHAR, TEXT = "VARCHAR(255)", "TEXT"
VARCHAR_LENGTH = 255
FLOAT_TYPES = (FLOAT, "DOUBLE PRECISION")

# Supported formats as Java regular expressions, where \d matches only ASCII digits.
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_OF_DAY = _HOUR_MINUTE + r":[0-5]\d(?:\.\d{1,9})?"
_ZONE_OFFSET = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_DASHED = r"\d{4}-\d\d-\d\d"
_SLASHED = r"\d{4}/\d\d/\d\d"
_MONTH_FIRST = r"\d\d/\d\d/\d{4}"
_HYPHENATED_UUID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
TIME_PATTERN = f"{_TIME_OF_DAY}|{_HOUR_MINUTE}"
DATE_PATTERN = f"{_DASHED}|{_SLASHED}|{_MONTH_FIRST}"
TIMESTAMP_PATTERN = f"(?:{_DASHED}[ T]|{_SLASHED} ){_TIME_OF_DAY}"
ZONED_TIMESTAMP_PATTERN = f"{_DASHED}T{_TIME_OF_DAY}{_ZONE_OFFSET}"
DATE_OR_TIMESTAMP_PATTERN = (
    f"{DATE_PATTERN}|{TIMESTAMP_PATTERN}|{ZONED_TIMESTAMP_PATTERN}"
)
INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?+\d*+|\.\d++)"
FLOAT_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?\d++)?"
BOOLEAN_PATTERN = "true|false"
UUID_PATTERN = (
    rf"\p{{XDigit}}{{32}}|(?i:urn:uuid:)?{_HYPHENATED_UUID}|\{{{_HYPHENATED_UUID}\}}"
)
INTERVAL_PATTERN = rf"[+-]?\d++ {_TIME_OF_DAY}"

_SIZED_DECIMAL = re.compile(r"(?:DECIMAL|NUMERIC)\((\d+), ?(\d+)\)")


def is_empty(cell: str) -> str:
    """Check whether a cell is null or an empty string. Whitespace does not count as empty."""
    return f"({cell} IS NULL OR {cell} = '')"


def infer_cell_type(cell: str) -> str:
    """Infer the narrowest type for a cell. Cheap character checks run first to avoid unnecessary regex matching."""
    return f"""coalesce(
        CASE
            WHEN {is_empty(cell)} THEN '{NULL}'
            WHEN {cell} < '+' OR {cell} >= ':' THEN NULL
            WHEN contains({cell}, ':') THEN
                CASE
                    WHEN substr({cell}, 3, 1) = ':' THEN IF({matches_pattern(cell, TIME_PATTERN)}, '{TIME}', NULL)
                    WHEN {_parse_date(cell)} IS NULL THEN NULL
                    WHEN contains({cell}, 'T') AND {matches_pattern(cell, ZONED_TIMESTAMP_PATTERN)} THEN '{TIMESTAMPZ}'
                    WHEN {matches_pattern(cell, TIMESTAMP_PATTERN)} THEN '{TIMESTAMP}'
                END
            WHEN (contains({cell}, '/') OR substr({cell}, 8, 1) = '-') AND {matches_pattern(cell, DATE_PATTERN)} THEN
                IF({_parse_date(cell)} IS NULL, NULL, '{DATE}')
            WHEN NOT contains({cell}, '.') AND {matches_pattern(cell, INTEGER_PATTERN)} THEN
                CASE
                    WHEN octet_length({cell}) < 10 THEN '{INT}'
                    WHEN try_cast({cell} AS BIGINT) IS NULL THEN '{FLOAT}'
                    ELSE IF(try_cast({cell} AS BIGINT) BETWEEN {-(2**31)} AND {2**31 - 1}, '{INT}', '{BIGINT}')
                END
            WHEN {matches_pattern(cell, FLOAT_PATTERN)} THEN '{FLOAT}'
        END,
        CASE
            WHEN {cell} IN ('true', 'false') THEN '{BOOLEAN}'
            WHEN octet_length({cell}) BETWEEN 32 AND 45 AND {matches_pattern(cell, UUID_PATTERN)} THEN '{UUID}'
            WHEN length({cell}) <= {VARCHAR_LENGTH} THEN '{VARCHAR}'
            ELSE '{TEXT}'
        END)"""


def parse_utc_timestamp(cell: str) -> str:
    """Parse a date or timestamp as a UTC ``timestamp_ntz`` truncated to microseconds, or null if it is invalid."""
    offset_minutes = f"""
        IF(length({cell}) > 19 AND substr({cell}, -6, 1) IN ('+', '-'),
           int(substr({cell}, -6, 3)) * 60 + int(substr({cell}, -6, 1) || substr({cell}, -2)), 0)"""
    utc_timestamp = (
        f"{_parse_timestamp_ntz(cell)} - make_dt_interval(0, 0, {offset_minutes})"
    )
    return (
        f"IF({matches_pattern(cell, DATE_OR_TIMESTAMP_PATTERN)}, {utc_timestamp}, NULL)"
    )


def cast_cell(cell: str, column_type: str) -> str:
    """Cast a cell to ``column_type``. Empty or invalid values become null.

    In addition to the inferred types, this supports SMALLINT, DOUBLE PRECISION, DECIMAL(p,s), NUMERIC(p,s),
    INTERVAL (``<days> HH:mm:ss``), CHAR and BYTEA. TIME and UUID values remain strings.
    """
    if column_type in (VARCHAR, TEXT):
        length_check = (
            f" AND length({cell}) <= {VARCHAR_LENGTH}" if column_type == VARCHAR else ""
        )
        return f"IF({cell} != ''{length_check}, {cell}, NULL)"
    if decimal_match := _SIZED_DECIMAL.fullmatch(column_type):
        lossless_pattern = (
            rf"(?![^.]*\.\d{{{decimal_match[2]}}}0*[1-9]){DECIMAL_PATTERN}"
        )
        return f"IF({matches_pattern(cell, lossless_pattern)}, try_cast({cell} AS DECIMAL({decimal_match[1]}, {decimal_match[2]})), NULL)"
    conversions = {
        TIME: (TIME_PATTERN, cell),
        TIMESTAMPZ: (
            ZONED_TIMESTAMP_PATTERN,
            f"IF({_parse_date(cell)} IS NULL, NULL, try_cast({cell} AS TIMESTAMP_LTZ))",
        ),
        TIMESTAMP: (f"{TIMESTAMP_PATTERN}|{DATE_PATTERN}", _parse_timestamp_ntz(cell)),
        DATE: (DATE_PATTERN, _parse_date(cell)),
        INT: (INTEGER_PATTERN, f"try_cast({cell} AS INT)"),
        BIGINT: (INTEGER_PATTERN, f"try_cast({cell} AS BIGINT)"),
        **dict.fromkeys(FLOAT_TYPES, (FLOAT_PATTERN, f"try_cast({cell} AS DOUBLE)")),
        BOOLEAN: (BOOLEAN_PATTERN, f"{cell} = 'true'"),
        UUID: (UUID_PATTERN, cell),
        "SMALLINT": (INTEGER_PATTERN, f"try_cast({cell} AS SMALLINT)"),
        "INTERVAL": (INTERVAL_PATTERN, f"try_cast({cell} AS INTERVAL DAY TO SECOND)"),
        "CHAR": ("(?s).", cell),
        "BYTEA": (r"\\x(?:\p{XDigit}{2})*+", f"unhex(substr({cell}, 3))"),
    }
    if column_type not in conversions:
        raise ValueError(f"unknown column type {column_type!r}")
    pattern, cast_expr = conversions[column_type]
    return f"IF({matches_pattern(cell, pattern)}, {cast_expr}, NULL)"


def _parse_date(cell: str) -> str:
    """Parse the leading date of a cell in a supported format. The result is null unless valid and after 0001-01-01."""
    year_first = f"""
        IF(substr({cell}, 3, 1) = '/', substr({cell}, 7, 4) || '/' || substr({cell}, 1, 5), substr({cell}, 1, 10))"""
    iso_date = f"replace({year_first}, '/', '-')"
    return f"IF({iso_date} > '0001-01-01', try_cast({iso_date} AS DATE), NULL)"


def _parse_timestamp_ntz(cell: str) -> str:
    """Parse the date and time of a cell in a supported format. The ``timestamp_ntz`` cast ignores any time zone."""
    return (
        f"try_cast(string({_parse_date(cell)}) || substr({cell}, 11) AS TIMESTAMP_NTZ)"
    )
