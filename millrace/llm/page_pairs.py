"""Find each page's nearest neighbours on the same host that are not near-duplicates of it.

A near-duplicate is the same article at another URL, or with a different counter, advert or comment. Diffing two
near-duplicates would remove the article, so consecutive near-duplicates in path order are grouped into a run. Each page
is compared with the pages immediately before and after its run, regardless of the run's length.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.expressions import coalesce_to_empty, url_host, url_path
from millrace.llm.page_lines import is_prose
from millrace.operators.frames import union_by_name
from millrace.operators.joins import lookup_join
from millrace.operators.sequences import SlicedWindow, previous, running_sum
from millrace.sources.storage import checkpoint_rows

# A line is site-wide if it appears in every run within this distance on either side, given at least this many runs.
NEIGHBOURS = 4

_MAX_LENGTH = (1 << 15) - 1
_RUNS_PER_BLOCK = 128


def line_code(line: str) -> int:
    """Return a line's 64-bit fingerprint: a 48-bit hash, a 15-bit capped length and a prose flag."""
    digest = int.from_bytes(xxhash.xxh64_digest(line.encode())[:6], signed=True)
    return digest << 16 | min(len(line), _MAX_LENGTH) << 1 | is_prose(line)


def pair_pages(outlines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per page eligible for a partner, given each page's ``key``, ``url`` and ``lines`` fingerprints.

    ``offers`` holds the partner candidates: the last page before its run and the first page after it, excluding any
    near-duplicates of the page. A candidate's ``lines`` is null if it has none in common with the page.
    ``everywhere`` holds the page's site-wide lines.
    """
    url = coalesce_to_empty("url")
    sort_keys = ["path", *key]
    deduplicated = outlines.dropDuplicates(key).withColumns(
        {"host": url_host(url), "path": url_path(url)}
    )
    pages = checkpoint_rows(
        deduplicated.where("host != '' AND size(lines) > 0"), "outlines"
    )
    host_window = SlicedWindow(pages, ["host"], sort_keys)
    page = F.struct("url", "path", "lines")
    with_previous = host_window.annotate(pages, earlier=previous(page))
    with_run_starts = with_previous.withColumn(
        "opens", ~_are_near_duplicates(page, F.col("earlier")).eqNullSafe(True)
    ).drop("earlier")
    runs = checkpoint_rows(
        host_window.annotate(
            with_run_starts, run=running_sum(F.col("opens").cast("int"))
        ),
        "page-runs",
    )

    # The first page of a run gets its candidates directly from the run context. Only its near-duplicates need a join.
    duplicate_context = F.when(F.col("size") > 1, F.struct("sides", "common")).alias(
        "around"
    )
    run_context = _build_run_context(runs, page, F.struct(*sort_keys))
    first_pages = checkpoint_rows(
        run_context.select(
            "host",
            "run",
            "first.*",
            *_get_partner_candidates(F.col("head")),
            duplicate_context,
        ),
        "first-pages",
    )
    multi_page_runs = first_pages.where("around IS NOT NULL").select(
        "host", "run", "around.*"
    )
    near_duplicates = lookup_join(
        runs.where("NOT opens"), multi_page_runs, ["host", "run"], "inner"
    )
    return union_by_name(
        [
            first_pages.select(*key, "offers", "everywhere"),
            near_duplicates.select(*key, *_get_partner_candidates(page)),
        ]
    )


def _get_partner_candidates(page: Column) -> tuple[Column, Column]:
    """Return a page's partner candidates (``offers``) and site-wide lines (``everywhere``) from its run context."""

    def prune_disjoint_lines(candidate: Column) -> Column:
        return candidate.withField(
            "lines",
            F.when(
                F.arrays_overlap(page["lines"], candidate["lines"]), candidate["lines"]
            ),
        )

    candidates = F.transform(
        F.filter("sides", lambda neighbour: ~_are_near_duplicates(page, neighbour)),
        prune_disjoint_lines,
    )
    return candidates.alias("offers"), F.array_intersect(page["lines"], "common").alias(
        "everywhere"
    )


def _are_near_duplicates(left: Column, right: Column) -> Column:
    """Return whether two pages share at least half the prose of either page, by character count.

    If either has no prose, all lines count instead: the overlap must cover the whole of the smaller page, or at least
    half of it if the paths are equal.
    """

    def count_chars(lines: Column, only_prose: bool) -> Column:
        codes = (
            F.filter(lines, lambda code: code.bitwiseAND(1) == 1)
            if only_prose
            else lines
        )
        lengths = F.transform(
            F.array_distinct(codes),
            lambda code: F.shiftright(code, 1).bitwiseAND(_MAX_LENGTH),
        )
        return F.aggregate(lengths, F.expr("0L"), lambda total, length: total + length)

    def compute_overlap(only_prose: bool) -> Column:
        min_chars = F.least(
            count_chars(left["lines"], only_prose),
            count_chars(right["lines"], only_prose),
        )
        return F.try_divide(
            count_chars(F.array_intersect(left["lines"], right["lines"]), only_prose),
            min_chars,
        )

    return F.coalesce(
        compute_overlap(True) >= 0.5,
        compute_overlap(False)
        >= F.when(left["path"] == right["path"], 0.5).otherwise(1),
    )


def _build_run_context(runs: DataFrame, page: Column, sort_key: Column) -> DataFrame:
    """Return each run's adjacent pages (``sides``) and the lines ``common`` to the first pages of neighbouring runs.

    Each row also has the run's ``size``, its first page (``head``) and that page's sort key (``first``).
    Run numbers are consecutive, so each host is partitioned into blocks that overlap by ``NEIGHBOURS``.
    """
    head = F.min_by(page, sort_key).alias("head")
    tail = F.max_by(page, sort_key).alias("tail")
    blocks_sql = f"sequence((run - {NEIGHBOURS}) div {_RUNS_PER_BLOCK}, (run + {NEIGHBOURS}) div {_RUNS_PER_BLOCK})"
    run_bounds = runs.groupBy("host", "run").agg(
        head, tail, F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    exploded = run_bounds.withColumn(
        "tail", F.expr("IF(size > 1, tail, NULL)")
    ).selectExpr("*", f"explode({blocks_sql}) AS block")
    block_window = Window.partitionBy("host", "block").orderBy("run")
    frames = block_window.rowsBetween(-NEIGHBOURS, -1), block_window.rowsBetween(
        1, NEIGHBOURS
    )
    with_neighbours = exploded.withColumns(
        {
            "sides": F.array(
                F.lag(F.coalesce("tail", "head")).over(block_window),
                F.lead("head").over(block_window),
            ),
            "around": F.concat(
                *(F.collect_list("head.lines").over(frame) for frame in frames)
            ),
        }
    )
    intersection_sql = "aggregate(around, around[0], (common, lines) -> array_intersect(common, lines))"
    common_sql = (
        f"IF(size(around) >= {NEIGHBOURS}, {intersection_sql}, array()) AS common"
    )
    deduplicated = with_neighbours.where(f"block = run div {_RUNS_PER_BLOCK}")
    return deduplicated.selectExpr(
        "host", "run", "size", "first", "head", "sides", common_sql
    )
