"""Extract main text by diffing each page against the page with the nearest URL on the same host.

The two pages' lines are aligned by longest common subsequence (LCS), and matching lines are treated as the site's
template. Markup corrects two weaknesses of diffing alone: it misses boilerplate that varies between pages, such as
adverts and comments, and it would remove a paragraph that two articles happen to share.

Pages are paired using their outlines, which hold one integer fingerprint per line. The line text is shuffled only
once, in compressed form, and without skew regardless of host size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.batches import as_bytes, map_texts, chunk_text_batches
from millrace.llm.expressions import coalesce_to_empty, url_path
from millrace.llm.page_lines import LineRole, extract_page_lines
from millrace.llm.page_pairs import line_code, pair_pages
from millrace.operators.joins import salted_join
from millrace.operators.skew import find_hot_groups, override_slice_size

SLICE_PAGES = 400
# On a page with a marked article, an unmarked block is kept only if it is longer than both this and the whole article.
PARAGRAPH_CHARS = 200

_PAGE_KEY = ["address", "content"]
_RESULT_SCHEMA = "text string, n_chars bigint, n_shared_lines bigint, n_marked_lines bigint, partner_url string"


def extract_main_text(pages: DataFrame, slice_pages: int = SLICE_PAGES) -> DataFrame:
    """Return one row per page: ``page_id``, ``url``, its main ``text`` (blocks joined by spaces) and ``n_chars``.

    ``partner_url`` identifies the page it was diffed against: the ``pair_pages`` candidate with the longer common path
    prefix, or the earlier one on a tie. ``n_marked_lines`` counts lines removed based on markup, and
    ``n_shared_lines`` those removed by the diff. A shared line inside a marked article is removed only if all
    neighbouring pages also contain it, and never if that would empty the article. ``slice_pages`` controls how the
    work is partitioned and does not affect the result.

    A null or empty page produces empty text, and long pages are never truncated. A page with no host, or whose host
    has only its near-duplicates, has no partner and is cleaned using markup alone. Duplicate rows each produce a row,
    and neither duplicates nor any number of near-duplicates remove each other's text. Other columns are ignored, and
    empty input produces an empty result.
    """
    key_columns = F.xxhash64("url", "page_id").alias("address"), F.xxhash64(
        "html"
    ).alias("content")
    keyed_pages = pages.select(
        *key_columns, "page_id", "url", F.col("html").alias("text")
    )
    with override_slice_size(pages.sparkSession, slice_pages):
        pairs = pair_pages(
            map_texts(
                keyed_pages, [*_PAGE_KEY, "url"], _build_outlines, "lines array<bigint>"
            ),
            _PAGE_KEY,
        )
        hot_groups = find_hot_groups(keyed_pages, ["address"])
    parsed = map_texts(
        keyed_pages,
        [*_PAGE_KEY, "page_id", "url"],
        _compress_lines,
        "text binary, roles binary",
    )
    paired = salted_join(
        parsed, pairs, _PAGE_KEY, "left", hot_groups, F.spark_partition_id()
    )
    schema = StructType(
        [
            keyed_pages.schema["page_id"],
            keyed_pages.schema["url"],
            *StructType.fromDDL(_RESULT_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def diff_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            yield pa.RecordBatch.from_pylist(
                list(map(_extract_page_text, chunk.to_pylist())), arrow_schema
            )

    return paired.withColumn("path", url_path(coalesce_to_empty("url"))).mapInArrow(
        diff_batches, schema
    )


def align_lines(lines: Sequence, other_lines: Sequence) -> list[int]:
    """Return the indices in ``lines`` of a longest common subsequence with ``other_lines``."""
    codes = {
        line: code for code, line in enumerate(set(lines).intersection(other_lines))
    }
    positions = [i for i, line in enumerate(lines) if line in codes]
    left, right = (
        [codes[line] for line in side if line in codes] for side in (lines, other_lines)
    )
    return [positions[i] for i in _hirschberg(left, right)]


def _hirschberg(left: list[int], right: list[int]) -> list[int]:
    """Return LCS indices in ``left`` using linear memory: halve ``left``, split ``right`` optimally, and recurse."""
    if left == right:
        return list(range(len(left)))
    if len(left) <= 1 or not right:
        return [i for i, code in enumerate(left) if code in right]
    middle = len(left) // 2
    forward = _compute_lcs_lengths(left[:middle], right)
    backward = _compute_lcs_lengths(left[middle:][::-1], right[::-1])
    split = int(np.argmax(forward + backward[::-1]))
    return _hirschberg(left[:middle], right[:split]) + [
        middle + i for i in _hirschberg(left[middle:], right[split:])
    ]


def _compute_lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` with each prefix of ``right``."""
    codes = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for code in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (codes == code)), out=lengths[1:]
        )
    return lengths


def _build_outlines(pages: pa.Array) -> list[list]:
    """Return the fingerprints of each page's non-boilerplate lines."""
    parsed = (
        extract_page_lines(html.decode(errors="replace")) for html in as_bytes(pages)
    )
    return [
        [
            [line_code(line) for line, role in lines if role != LineRole.FURNITURE]
            for lines in parsed
        ]
    ]


def _compress_lines(pages: pa.Array) -> list[list]:
    """Return each page's non-boilerplate lines, compressed for the shuffle, and the roles of all its lines."""
    compressor = zstandard.ZstdCompressor(level=1)
    texts = []
    roles = []
    for html in as_bytes(pages):
        lines = extract_page_lines(html.decode(errors="replace"))
        content = "".join(
            f"{line}\n" for line, role in lines if role != LineRole.FURNITURE
        )
        texts.append(compressor.compress(content.encode()))
        roles.append(bytes(role for _, role in lines))
    return [texts, roles]


def _extract_page_text(page: dict) -> dict:
    lines = zstandard.decompress(page["text"]).decode().split("\n")[:-1]
    roles = [role for role in page["roles"] if role != LineRole.FURNITURE]
    article_indices, shared_indices = {
        i for i, role in enumerate(roles) if role == LineRole.ARTICLE
    }, set()
    partner = max(
        page["offers"] or (),
        key=lambda candidate: len(commonprefix([page["path"], candidate["path"]])),
        default=None,
    )
    if partner and partner["lines"]:
        codes = list(map(line_code, lines))
        sitewide_codes = set(page["everywhere"])
        shared_indices = {
            i
            for i in align_lines(codes, partner["lines"])
            if i not in article_indices or codes[i] in sitewide_codes
        }
        if article_indices <= shared_indices:
            shared_indices -= article_indices
    length_threshold = (
        max(
            sum(len(lines[i]) for i in article_indices - shared_indices),
            PARAGRAPH_CHARS,
        )
        if article_indices
        else 0
    )
    remaining = (
        entry
        for i, entry in enumerate(zip(lines, roles, strict=True))
        if i not in shared_indices
    )
    main_lines = [
        line
        for line, role in remaining
        if role != LineRole.UNMARKED or len(line) > length_threshold
    ]
    text = " ".join(main_lines)
    return {
        **page,
        "text": text,
        "n_chars": len(text),
        "n_shared_lines": len(shared_indices),
        "n_marked_lines": len(page["roles"]) - len(shared_indices) - len(main_lines),
        "partner_url": partner and partner["url"],
    }
