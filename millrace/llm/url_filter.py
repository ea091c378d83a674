"""URL filtering by host and path rules, falling back to the likelihood ratio of two character n-gram models.

The URLs that the rules allow and block each train a variable-order Markov model, smoothed by Witten-Bell
interpolation. Any other URL is classified by its per-character log-likelihood ratio, calibrated on held-out
rule-labeled URLs. Each distinct URL is scored once, and the scores are joined back to the pages with a salted join.
Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.expressions import (
    ascii_lower,
    bind,
    expand_struct,
    coalesce_to_empty,
    url_host,
    url_path,
)
from millrace.operators.joins import lookup_join
from millrace.sources.storage import checkpoint_rows

ALLOW, BLOCK = VERDICTS = "allow", "block"
CONTEXT_CHARS = 4
MAX_BROADCAST_GRAMS = 500_000

# Printable ASCII without uppercase letters and with all digits mapped to 0, plus the start and end markers. This
# bounds both the number of n-grams and the number of rows that share a context.
_ALPHABET_SIZE = 61
_CALIBRATION_FOLDS = 5
_SALT_BUCKETS = 32
# Log ratios are summed as fixed-point integers, so that equal URLs get equal scores regardless of partitioning.
_UNITS_PER_NAT = 1_000_000


class Rule(NamedTuple):
    """Allows or blocks URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, verdict: str, text: str) -> Rule:
        """Read a rule written as its host and path, such as ``example.com/en/``."""
        host, slash, rest = text.partition("/")
        return cls(verdict, host.lower(), slash + rest)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    min_probability: float = 0.5,
    context_chars: int = CONTEXT_CHARS,
    max_broadcast_grams: int = MAX_BROADCAST_GRAMS,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, longest matching ``rule`` (or null) and ``verdict``.

    ``log_ratio`` is the URL's log-likelihood ratio of allowed to blocked, in nats per character, and ``p_allow`` is its
    calibrated probability under equal class priors. A URL that matches no rule is allowed if ``p_allow`` is at least
    ``min_probability``. If the calibration fold lacks a class or does not separate the two, ``p_allow`` is 0.5.

    A null or empty URL, or one without ``://``, has an empty host and path and matches no rule. URLs are never
    truncated. Among rules of equal length, the first listed takes precedence. Null ids and duplicate rows pass
    through, other columns are ignored, and empty input produces an empty result.
    """
    if unknown := {rule.verdict for rule in rules} - set(VERDICTS):
        raise ValueError(f"a rule's verdict must be one of {VERDICTS}, not {unknown}")
    page_urls = pages.select("page_id", coalesce_to_empty("url"))
    url = F.col("url")
    url_parts = F.struct(url_host(url).alias("host"), url_path(url).alias("path"))
    url_counts = page_urls.groupBy("url").agg(F.count("*").alias("copies"))
    is_held_out = (F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0).alias(
        "calibrates"
    )
    labeled_urls = checkpoint_rows(
        url_counts.select(
            "*",
            is_held_out,
            expand_struct(bind(url_parts, lambda parts: _match_rule(parts, rules))),
        ),
        "urls",
    )
    ngrams = labeled_urls.withColumn(
        "gram", F.explode(_extract_ngrams(url, context_chars))
    )
    ratios = checkpoint_rows(_compute_log_ratios(ngrams, context_chars), "ratios")
    if ratios.count() <= max_broadcast_grams:
        scored_ngrams = ngrams.join(F.broadcast(ratios), "gram")
    else:
        salted = ngrams.withColumn("salt", F.pmod(F.hash("url"), F.lit(_SALT_BUCKETS)))
        scored_ngrams = salted.join(
            ratios.selectExpr(
                "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS salt"
            ),
            ["gram", "salt"],
        )
    log_ratio = (F.sum("units") / F.count("*") / _UNITS_PER_NAT).alias("log_ratio")
    scored_urls = checkpoint_rows(
        scored_ngrams.groupBy(*labeled_urls.columns).agg(log_ratio), "scored"
    )
    scored_pages = lookup_join(
        page_urls,
        scored_urls.withColumn("p_allow", _calibrate_probability(scored_urls)),
        ["url"],
    )
    predicted_verdict = F.when(F.col("p_allow") >= min_probability, ALLOW).otherwise(
        BLOCK
    )
    verdict = F.coalesce("ruled", predicted_verdict).alias("verdict")
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict, "log_ratio", "p_allow"
    )


def _match_rule(url_parts: Column, rules: Sequence[Rule]) -> Column:
    """Add the longest matching ``rule`` and its verdict (``ruled``) to a struct of host and path."""

    def rule_if_matched(rule: Rule) -> Column:
        is_match = F.concat(F.lit("."), url_parts["host"]).endswith(
            f".{rule.host}"
        ) & url_parts["path"].startswith(rule.path)
        return F.when(
            is_match, F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = F.coalesce(
        *map(rule_if_matched, longest_first), F.lit(None).cast("array<string>")
    )
    return url_parts.withField("rule", best_match[0]).withField("ruled", best_match[1])


def _extract_ngrams(url: Column, context_chars: int) -> Column:
    """Return one n-gram ending at each character between the scheme and the fragment, plus one for the end marker."""
    stripped = ascii_lower(F.regexp_replace(url, r"(?s)\A[^:/]*://|#.*", ""))
    normalised = F.regexp_replace(
        F.translate(stripped, "123456789", "0" * 9), "[^!-~]", "%"
    )
    padded = F.concat(F.lit("\t" * context_chars), normalised, F.lit(" "))
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{context_chars + 1}}}))"), 1)


def _compute_log_ratios(ngrams: DataFrame, context_chars: int) -> DataFrame:
    """Compute the allow/block log ratio of each n-gram's last character, including n-grams unseen in training."""
    train_count_sql = {
        verdict: f"sum(IF(ruled = '{verdict}' AND NOT calibrates, copies, 0))"
        for verdict in VERDICTS
    }
    counts = checkpoint_rows(
        ngrams.groupBy("gram").agg(
            *(F.expr(sql).alias(name) for name, sql in train_count_sql.items())
        ),
        "grams",
    )
    suffixes = counts.selectExpr(
        "explode(transform(sequence(1, length(gram)), n -> right(gram, n))) gram",
        *VERDICTS,
    )
    context_window = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"))

    def compute_witten_bell_terms(verdict: str) -> Column:
        """Return the discounted probability for this context and the backoff weight for the next shorter one."""
        num_continuations = F.count_if(F.col(verdict) > 0).over(context_window)
        denominator = F.sum(verdict).over(context_window) + num_continuations
        discounted = F.try_divide(F.col(verdict), denominator)
        backoff = F.try_divide(num_continuations, denominator)
        return F.struct(
            F.coalesce(discounted, F.lit(0)).alias("own"),
            F.coalesce(backoff, F.lit(1)).alias("rest"),
        ).alias(verdict)

    suffix_counts = suffixes.groupBy("gram").agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )
    terms = checkpoint_rows(
        suffix_counts.select("gram", *map(compute_witten_bell_terms, VERDICTS)),
        "contexts",
    )
    model = terms.where("length(gram) = 1").selectExpr(
        "gram",
        *(
            f"{verdict}.own + {verdict}.rest / {_ALPHABET_SIZE} AS p_{verdict}"
            for verdict in VERDICTS
        ),
    )
    for order in range(2, context_chars + 2):
        order_terms = terms.where(F.length("gram") == order).withColumn(
            "shorter", F.expr("substr(gram, 2)")
        )
        model = order_terms.join(
            model.withColumnRenamed("gram", "shorter"), "shorter"
        ).selectExpr(
            "gram",
            *(
                f"{verdict}.own + {verdict}.rest * p_{verdict} AS p_{verdict}"
                for verdict in VERDICTS
            ),
        )
    return model.selectExpr(
        "gram", f"bigint(round(ln(p_{ALLOW} / p_{BLOCK}) * {_UNITS_PER_NAT})) AS units"
    )


def _calibrate_probability(scored_urls: DataFrame) -> Column:
    """Return the logistic curve obtained by fitting equal-variance Gaussians to each class's held-out log ratios."""
    held_out = scored_urls.where("calibrates AND ruled IS NOT NULL").groupBy("ruled")
    moments = held_out.agg(
        F.avg("log_ratio").alias("mean"), F.var_pop("log_ratio").alias("variance")
    )
    allowed, blocked = map({row.ruled: row for row in moments.collect()}.get, VERDICTS)
    if not allowed or not blocked or allowed.mean <= blocked.mean:
        return F.lit(0.5)
    slope = (allowed.mean - blocked.mean) / max(
        (allowed.variance + blocked.variance) / 2, 1e-6
    )
    return (
        1 + F.tanh(slope * (F.col("log_ratio") - (allowed.mean + blocked.mean) / 2) / 2)
    ) / 2
