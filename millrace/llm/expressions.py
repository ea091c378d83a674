"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def coalesce_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with the empty string, preserving its name."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, so the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def remove_white_space(text: Column) -> Column:
    """Remove all ASCII white space. Literal replacement operates on bytes, so it is faster than a regex."""
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text


def split_words(text: Column) -> Column:
    """Return the matches of ``WORD_PATTERN``, splitting on a single literal character for speed."""
    normalised = F.regexp_replace(text, r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalised, " "), "")


def has_word(text: Column) -> Column:
    """Return whether the text contains anything other than ASCII white space."""
    return F.when(text >= "!", True).otherwise(text.rlike(WORD_PATTERN))


def url_host(url: Column) -> Column:
    """Extract the lower-cased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Aliasing the value in an earlier ``select`` is not enough: the optimizer may inline it into a lambda, where it
    would be recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(record: Column) -> Column:
    """Select all fields of an expensive struct, so later filters and projections reuse it without recomputing it."""
    return F.inline(F.array(record))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Fold every prefix of an int array, from empty to full, using ``combine`` with an initial value of 0.

    Appending to an array copies it, so a plain fold would be quadratic. Instead, blocks of about sqrt(n) elements
    are folded first, and each result combines whole-block totals with one partial block.
    """

    def fold(items: Column, start: Column, end: Column, initial: Column) -> Column:
        folded = F.aggregate(
            F.sequence(start, end - 1), initial, lambda acc, i: combine(acc, items[i])
        )
        return F.when(end > start, folded).otherwise(initial)

    def scan_blocks(items: Column) -> Column:
        zero, size = F.lit(0), F.size(items)
        width = F.sqrt(size).cast("int") + 1
        blocks = F.transform(
            F.sequence(zero, size, width),
            lambda i: fold(items, i, F.least(i + width, size), zero),
        )

        def fold_prefix(totals: Column, count: Column) -> Column:
            return fold(
                items,
                count - count % width,
                count,
                fold(totals, zero, (count / width).cast("int"), zero),
            )

        return bind(
            blocks,
            lambda totals: F.transform(
                F.sequence(zero, size), lambda i: fold_prefix(totals, i)
            ),
        )

    return bind(values, scan_blocks)
