"""Tests for URL rules, and for the character n-gram models against a reference implementation. URLs are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from statistics import NormalDist, fmean, pvariance

import pytest

from millrace.llm import jobs
from millrace.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from millrace.sources.storage import write_table
from tests.support import get_physical_plan, collect_rows

URLS_SCHEMA = "page_id bigint, url string"


def padded(url):
    return "\t" * 4 + re.sub("[0-9]", "0", url.partition("://")[2]) + " "


def mean_log_probability(url, training_urls):
    counts_by_context = defaultdict(Counter)
    for text in map(padded, training_urls):
        for index in range(4, len(text)):
            for order in range(5):
                counts_by_context[text[index - order : index]][text[index]] += 1
    text, log_likelihood = padded(url), 0
    for index in range(4, len(text)):
        probability = 1 / 61
        for order in range(5):
            if counts := counts_by_context[text[index - order : index]]:
                probability = (counts[text[index]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(text) - 4)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, frame, tmp_path):
    cases = {
        "https://WWW.Example.com/en/A?x=/1#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://m.example.com/en/#://b": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/\n😀": ("example.com", "/EN/\n😀", "com/", ALLOW),
        "://net/fr/" + "x" * 50_000: ("net", "/fr/" + "x" * 50_000, "net/fr/", BLOCK),
        "http://É.com?/": ("É.com", "", None),
        "http://a.com:80/": ("a.com:80", "/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    write_table(frame(list(enumerate(cases)), URLS_SCHEMA), str(tmp_path), "pages")
    verdicts_df = jobs.url_verdicts(spark, str(tmp_path))
    for actual, expected in zip(collect_rows(verdicts_df), cases.values(), strict=True):
        assert actual[1 : 1 + len(expected)] == expected and actual[4] in (ALLOW, BLOCK)
    assert "Python" not in get_physical_plan(verdicts_df)


@pytest.mark.parametrize("max_broadcast_grams", [0, 10**6])
def test_unmatched_urls_get_verdict_of_similar_labeled_urls(
    corpus, max_broadcast_grams
):
    urls = [
        f"http://{site}/{number}"
        for site in ("news.test/story", "bets.test/casino")
        for number in range(60)
    ]
    urls += ["http://other.test/story/7", "http://other.test/casino/7"]
    pages_df = corpus([(None, url) for url in urls + urls[::7]], URLS_SCHEMA)
    rules = [Rule(ALLOW, "news.test"), Rule(BLOCK, "bets.test")]
    verdicts_df = filter_urls(pages_df, rules, max_broadcast_grams=max_broadcast_grams)
    assert verdicts_df.count() == pages_df.count()
    training_urls = [
        url
        for (url,) in collect_rows(pages_df.where("pmod(xxhash64(url), 5) != 0"), "url")
    ]
    unmatched_rows = collect_rows(
        verdicts_df.where("rule IS NULL"), "verdict", "path", "log_ratio"
    )
    assert [row[:2] for row in unmatched_rows] == [
        (ALLOW, "/story/7"),
        (BLOCK, "/casino/7"),
    ]
    for url, (_, _, log_ratio) in zip(urls[-2:], unmatched_rows, strict=True):
        allow_score, block_score = (
            mean_log_probability(url, [u for u in training_urls if site in u])
            for site in ("news", "bets")
        )
        assert log_ratio == pytest.approx(allow_score - block_score, abs=1e-5)


def test_probabilities_are_calibrated_on_holdout_log_ratios(corpus):
    rng = random.Random(5)
    sites = {"a.test": "abcde", "b.test": "cdefg", "c.test": "abcdefg"}
    urls = [
        f"http://{site}/{''.join(rng.choices(letters, k=12))}"
        for site, letters in [*sites.items()] * 50
    ]
    pages_df = corpus(list(enumerate(urls)), URLS_SCHEMA)
    holdout_urls = {
        url
        for (url,) in collect_rows(pages_df.where("pmod(xxhash64(url), 5) = 0"), "url")
    }
    urls_by_class = urls[0::3], urls[1::3]

    def compute_log_ratio(url):
        allow_score, block_score = (
            mean_log_probability(url, set(class_urls) - holdout_urls)
            for class_urls in urls_by_class
        )
        return allow_score - block_score

    samples = [
        [compute_log_ratio(url) for url in holdout_urls.intersection(class_urls)]
        for class_urls in urls_by_class
    ]
    pooled_stddev = math.sqrt(fmean(map(pvariance, samples)))
    allow_dist, block_dist = (
        NormalDist(fmean(sample), pooled_stddev) for sample in samples
    )
    verdicts_df = filter_urls(
        pages_df, [Rule(ALLOW, "a.test"), Rule(BLOCK, "b.test")], min_probability=0.7
    )
    unmatched_rows = collect_rows(
        verdicts_df.where("rule IS NULL"), "page_id", "verdict", "p_allow"
    )
    assert {verdict for _, verdict, _ in unmatched_rows} == {ALLOW, BLOCK}
    for log_ratio, (_, verdict, p_allow) in zip(
        map(compute_log_ratio, urls[2::3]), unmatched_rows, strict=True
    ):
        expected = allow_dist.pdf(log_ratio) / (
            allow_dist.pdf(log_ratio) + block_dist.pdf(log_ratio)
        )
        assert p_allow == pytest.approx(expected, abs=1e-3) and (verdict == ALLOW) == (
            expected >= 0.7
        )


def test_duplicate_rows_do_not_cause_task_skew(spark, rows_per_task):
    pages_df = spark.range(0, 800, numPartitions=8).selectExpr(
        "IF(id < 8, id, NULL) AS page_id",
        "concat('http://news.test/', least(id, 8)) AS url",
    )
    row_counts = rows_per_task(filter_urls(pages_df, [Rule(ALLOW, "news.test")]))
    assert sum(row_counts) == 800 and max(row_counts) <= 400


def test_empty_rules_and_empty_table(corpus):
    assert collect_rows(
        filter_urls(corpus([(1, "http://a.test/")], URLS_SCHEMA), []),
        "verdict",
        "p_allow",
    ) == [(ALLOW, 0.5)]
    assert filter_urls(corpus([], URLS_SCHEMA), [Rule(BLOCK, "test")]).isEmpty()
