"""Quoting and escaping helpers for SQL expression strings.

Expressions that are repeated for every column of a table are built as SQL strings, which take one Py4J call
instead of one call per operator.
"""

from __future__ import annotations


def quote(name: str) -> str:
    """Quote a name for the DataFrame API so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def identifier(name: str) -> str:
    """Return a SQL column reference that is safe from ``${...}`` substitution, which applies even inside quotes."""
    return f"IDENTIFIER({literal(quote(name))})" if "${" in name else quote(name)


def literal(text: str) -> str:
    """Return ``text`` as a SQL string literal. ``$`` is escaped to prevent Spark's variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def whole(pattern: str) -> str:
    """Anchor a regex at both ends. Java's ``$`` would also match before a trailing newline."""
    return rf"\A(?:{pattern})\z"


def matches_pattern(value: str, pattern: str) -> str:
    """Return a SQL predicate that tests whether ``value`` fully matches a regex."""
    return f"({value} RLIKE {literal(whole(pattern))})"
