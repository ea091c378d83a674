"""Rule-based line filtering: remove lines that violate a rule, then reject documents with too much text removed.

All logic uses row-level SQL expressions, so it runs in a single scan with no Python UDFs or shuffle by key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.expressions import (
    bind,
    expand_struct,
    has_word,
    coalesce_to_empty,
    split_words,
)
from millrace.operators.frames import repartition_if_small

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Terminal punctuation at the end of a word, or from a script that is written without spaces.
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?![0-9A-Z])|:\s*\z|[。！？؟।]"""
_NOISE = r"[#*$%&|<>{}~^]+|[!?]{2,}"
_MENU_SEPARATOR = r" [|»›>·•/] "
# Fast path: lines with only these characters cannot contain noise or separators, so those checks can be skipped.
_PLAIN_PROSE = r"""\A[a-z\x20A-Z,.0-9'"()\-:;À-ӿ]*+\z"""
# Navigation links, matched against the whole line, and site-wide boilerplate phrases, matched anywhere in it.
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "read more",
    "next",
    "next page",
    "previous",
    "previous page",
    "back to top",
    "skip to content",
    "share this",
    "contact us",
    "about us",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "click here",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level rules and the document-level filter."""

    max_noise_share: float = 0.1
    """Maximum fraction of a line's characters that may be symbols or runs of ``!`` and ``?``."""
    max_menu_entry_chars: int = 25
    """A line with multiple separators is a menu if its average segment length is at most this value."""
    max_notice_chars: int = 200
    """Longer lines are treated as prose, even if they contain a boilerplate phrase."""
    max_lost_share: float = 0.3
    """Maximum fraction of a document's characters that cleaning may remove before the document is rejected."""
    min_words: int = 10
    max_repeat_percent: int = 20


def first_violated_rule(
    line: Column, thresholds: QualityThresholds = QualityThresholds()
) -> Column:
    """Return the first rule a line violates (navigation, boilerplate or punctuation), or null if valid or blank."""
    length = F.length(line)
    is_short = length <= thresholds.max_notice_chars
    num_separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR))
    is_menu = num_separators >= F.greatest(
        F.lit(2), length / thresholds.max_menu_entry_chars - 1
    )
    is_nav_link = is_short & line.rlike(
        rf"(?i)\A\W*+(?:{'|'.join(MENU_ENTRIES)})\W*+\z"
    )
    is_boilerplate = is_short & line.rlike(
        rf"(?i)\b(?:{'|'.join(BOILERPLATE_PHRASES)})\b"
    )
    num_noise_chars = length - F.length(F.regexp_replace(line, _NOISE, ""))
    is_noisy = num_noise_chars > F.greatest(
        F.lit(2), length * thresholds.max_noise_share
    )
    return bind(
        ~line.rlike(_PLAIN_PROSE),
        lambda has_special_chars: F.when(~has_word(line), F.lit(None).cast("string"))
        .when(is_nav_link | (has_special_chars & is_menu), "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(
            ~line.rlike(_SENTENCE_END) | (has_special_chars & is_noisy), "punctuation"
        ),
    )


def assess_quality(
    text: Column, thresholds: QualityThresholds = QualityThresholds()
) -> Column:
    """Return a struct of quality metrics, filter flags and cleaned text for a non-null text; see ``clean_documents``."""

    def build_result(stats: Column) -> Column:
        num_words = stats["counts"]["words"]
        num_repeats = stats["counts"]["repeats"]
        cleaned = stats["lines"]["cleaned"]
        failed = (num_words < thresholds.min_words) | (
            100 * num_repeats > thresholds.max_repeat_percent * num_words
        )
        removed_ratio = F.when(
            stats["lines"]["removed"] > 0, 1 - F.length(cleaned) / F.length(text)
        ).otherwise(0.0)
        return F.struct(
            num_words.alias("n_words"),
            stats["counts"]["characters"].alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN))
            .cast("bigint")
            .alias("n_symbols"),
            stats["lines"]["repeated"].alias("n_dup_lines"),
            num_repeats.alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & (removed_ratio <= thresholds.max_lost_share)).alias("kept"),
            stats["lines"]["removed"].alias("n_removed_lines"),
            removed_ratio.alias("lost_share"),
            cleaned.alias("clean_text"),
        )

    word_stats = bind(split_words(text), _count_words)
    line_stats = bind(
        F.split(text, "\n"), lambda lines: _clean_lines(lines, thresholds)
    )
    return bind(
        F.struct(word_stats.alias("counts"), line_stats.alias("lines")), build_result
    )


def clean_documents(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add the cleaned text, filter flags and quality metrics to every row.

    Metrics describe the original text: ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``, lines that contain
    a word and duplicate an earlier line; and ``n_repeat_words``, words covered by any repeated five-word window.
    ``base_failed`` flags texts with too few words or too many repeated words. ``clean_text`` omits the
    ``n_removed_lines`` lines that violate a rule, and ``lost_share`` is the fraction of characters removed. ``kept`` is
    true unless the document failed or ``lost_share`` is too high. Text with no violations is returned unchanged.

    Null and empty texts have no words and are not kept. Texts are never truncated. Duplicate rows get identical
    results, empty input returns an empty result, and output columns overwrite input columns of the same name.
    """
    assessed = repartition_if_small(docs).select(
        F.struct("*").alias("row"),
        expand_struct(assess_quality(coalesce_to_empty("text"), thresholds)),
    )
    result_cols = assessed.columns[1:]
    passthrough_cols = (
        assessed["row"][name].alias(name)
        for name in docs.columns
        if name.lower() not in result_cols
    )
    return assessed.select(*passthrough_cols, *result_cols)


def _clean_lines(lines: Column, thresholds: QualityThresholds) -> Column:
    non_blank_lines = F.filter(lines, has_word)
    num_duplicates = bind(
        non_blank_lines,
        lambda values: F.size(values) - F.size(F.array_distinct(values)),
    )
    return bind(
        F.filter(lines, lambda line: first_violated_rule(line, thresholds).isNull()),
        lambda valid_lines: F.struct(
            F.array_join(valid_lines, "\n").alias("cleaned"),
            (F.size(lines) - F.size(valid_lines)).cast("bigint").alias("removed"),
            num_duplicates.cast("bigint").alias("repeated"),
        ),
    )


def _count_words(words: Column) -> Column:
    """Count words, characters and words in repeated windows. Repeats are found cheaply by hash, then verified by text."""

    def get_window(pos: Column) -> list[Column]:
        return [
            F.get(words, pos + offset if offset else pos)
            for offset in range(REPEAT_WINDOW)
        ]

    def count_repeated_words(hashes: Column) -> Column:
        # Pack the window's hash into the upper 32 bits and its position into the lower 32, so the sort is on plain longs.
        packed = F.transform(hashes, lambda value, pos: F.shiftleft(value, 32) + pos)
        hash_matches = _find_duplicate_entries(
            packed, lambda entry: F.shiftright(entry, 32)
        )
        candidate_starts = F.transform(
            hash_matches, lambda entry: entry.bitwiseAND((1 << 32) - 1).cast("int")
        )
        candidates = F.transform(
            candidate_starts,
            lambda pos: F.struct(
                F.concat_ws(" ", *get_window(pos)).alias("key"), pos.alias("at")
            ),
        )
        num_covered = bind(
            F.sort_array(
                _find_duplicate_entries(candidates, lambda entry: entry["key"])["at"]
            ),
            _count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), num_covered
        ).otherwise(0)

    window_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
        lambda pos: F.xxhash64(*get_window(pos)),
    )
    num_repeats = F.when(
        F.size(words) > REPEAT_WINDOW, bind(window_hashes, count_repeated_words)
    ).otherwise(0)
    counts = {
        "words": F.size(words),
        "characters": F.length(F.array_join(words, "")),
        "repeats": num_repeats,
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must make equal keys adjacent."""

    def select_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return bind(F.sort_array(entries), select_duplicates)


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda total, count: total + count)
