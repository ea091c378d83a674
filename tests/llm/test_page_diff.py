"""Tests for main-text extraction. The sites and pages are synthetic."""

from __future__ import annotations

import html
import random
import re
from functools import cache
from itertools import product
from os.path import commonprefix

from hypothesis import given
from hypothesis import strategies as st

from millrace.llm import jobs
from millrace.llm.documents import PAGES
from millrace.llm.page_diff import align_lines, extract_main_text
from tests.llm.samples import prose
from tests.support import collect_rows


def extract_page_texts(pages_df, **options):
    return dict(collect_rows(extract_main_text(pages_df, **options), "page_id", "text"))


@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(a, b):
        return (
            max(
                lcs_length(a[1:], b),
                lcs_length(a, b[1:]),
                lcs_length(a[1:], b[1:]) + (a[0] == b[0]),
            )
            if a and b
            else 0
        )

    matched_indices = align_lines(left, right)
    right_iter = iter(right)
    assert matched_indices == sorted(set(matched_indices)) and len(
        matched_indices
    ) == lcs_length(left, right)
    assert all(left[i] in right_iter for i in matched_indices)


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    def extract_article(page_html):
        return " ".join(
            html.unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page_html)[0]
                )
            ).split()
        )

    pages = collect_rows(PAGES.read(spark, data_dir))
    expected = [
        (page_id, url, extract_article(page_html), len(extract_article(page_html)))
        for page_id, url, page_html in pages
    ]
    assert (
        collect_rows(
            jobs.page_texts(spark, data_dir), "page_id", "url", "text", "n_chars"
        )
        == expected
    )


def test_diff_alone_removes_section_boilerplate_regardless_of_slice_size(corpus):
    def make_page(page_id):
        section = ("blog", "news", "shop")[page_id % 3]
        body = f"<p>The {section} section</p><p>Story {page_id}.</p><p>End of {section}</p><p>Imprint</p>"
        return page_id, f"https://site.test/{section}/{page_id}", body

    pages_df = corpus([make_page(page_id) for page_id in range(60)], PAGES.schema)
    assert extract_page_texts(pages_df) == {
        page_id: f"Story {page_id}." for page_id in range(60)
    }
    for slice_pages in (2, 12):
        assert collect_rows(extract_main_text(pages_df, slice_pages)) == collect_rows(
            extract_main_text(pages_df, 10**6)
        )


def test_removes_article_lines_only_if_shared_by_all_neighbours(corpus):
    def make_page(page_id):
        quote = "<p>A shared quote.</p>" * (page_id < 2)
        return (
            page_id,
            f"http://a.test/{page_id}",
            f"<article><p>Own {page_id}.</p>{quote}<p>Follow us!</p></article>",
        )

    actual = extract_page_texts(
        corpus([make_page(page_id) for page_id in range(6)], PAGES.schema)
    )
    assert actual == {
        page_id: f"Own {page_id}." + " A shared quote." * (page_id < 2)
        for page_id in range(6)
    }


def test_markup_based_extraction_for_unpaired_pages(corpus):
    cases = {
        None: "",
        "": "",
        "plain &amp;lt; t<b>ex</b>t&#x21; \n\t &eacute;😀<br>next": "plain &lt; text! é😀 next",
        "<title>T</title><script>a='</p>'</script><style>p{}</style><!-- c --><![odd[ x ]]><p>Seen": "Seen",
        "<header><h1>Site</h1></header><div><a>Home</a></div><p>Body <a>link</a></p><form>Find</form>": "Body link",
        "<p class=cookie-notice>Accept<p>Body</div><aside>More</aside><div id=comments><article>Nice</article>": "Body",
        "<div class=sidebar-layout><main><header><h1>Title</h1></header><p>A body.</main>Stray": "Title A body.",
        "<a name=top><p>After an open anchor": "After an open anchor",
        "<div class=content-sidebar-wrap><article><p>Story.</article><div class=sidebar>Other.</div></div>": "Story.",
        "<article class='post comments-open'><p>Story.</p></article><p>Imprint.": "Story.",
        "<form><p>A story.</p><p>Its end.</p><div class=ad>Buy.</div></form>": "A story. Its end.",
        "<p>Story.<div id=comments><article>A comment that is far longer than the story.": "Story.",
        "<div class=ad>All the prose of the page.</div><article></article>": "",
        "<p>Story text. <span class=ad>Buy now</span> More.</p>": "Story text. More.",
        "<article>Short.</article>"
        + "<p>A sentence beside the article.</p>" * 20: "Short.",
        f"<article>A teaser.</article><p>{prose(3, 60, 60)}<p>Imprint": f"A teaser. {prose(3, 60, 60)}",
        "<nav>Menu<main>After an open menu": "After an open menu",
        "<p>"
        + prose(2, 40_000).replace("\n", "<b><p>"): prose(2, 40_000).replace("\n", " "),
    }
    pages_df = corpus(
        [(page_id, None, page_html) for page_id, page_html in enumerate(cases)],
        PAGES.schema,
    )
    assert extract_page_texts(pages_df) == dict(enumerate(cases.values()))


def test_pages_are_not_diffed_against_duplicates_or_other_hosts(corpus):
    duplicate_row = (1, "http://a.test/1", "<h1>Menu</h1><p>One</p>")
    rows = [
        duplicate_row,
        duplicate_row,
        (None, "http://A.test/2", "<p>Menu</p><p>Two</p>"),
        (3, "http://b.test/1", "<p>Menu<p>Three"),
    ]
    actual = collect_rows(
        extract_main_text(corpus(rows, PAGES.schema)), "page_id", "text"
    )
    assert actual == [(1, "One"), (1, "One"), (3, "Menu Three"), (None, "Two")]
    assert extract_main_text(corpus([], PAGES.schema)).isEmpty()


def test_removes_boilerplate_from_long_duplicate_run_regardless_of_slice_size(corpus):
    def make_case(page_id, host, layout):
        story = "Hot story." if 3 <= page_id % 100 < 43 else f"Story {page_id}."
        body = f"<nav>Advert {page_id}</nav>" + layout.format(
            f"<p>Menu</p><p>{story}</p><p>Follow us!</p>"
        )
        return (page_id, f"http://{host}/{page_id:03}", body), story

    cases = [make_case(page_id, "plain.test", "{}") for page_id in range(46)]
    cases += [
        make_case(page_id, "marked.test", "<article>{}</article>")
        for page_id in range(100, 146)
    ]
    cases += [cases[20]] * 20
    pages_df = corpus([row for row, _ in cases], PAGES.schema)
    unsliced_rows = collect_rows(extract_main_text(pages_df, 10**6))
    assert sorted((row[0], row[2]) for row in unsliced_rows) == sorted(
        (row[0], story) for row, story in cases
    )
    assert all(row[-1] for row in unsliced_rows)
    for slice_pages in (2, 20):
        assert collect_rows(extract_main_text(pages_df, slice_pages)) == unsliced_rows


def test_alternating_duplicates_are_paired_with_distinct_pages(corpus):
    def make_page(page_id):
        story = (
            "<p>Hot story.</p>" + "<p>Update.</p>" * (page_id % 2)
            if page_id < 40
            else f"<p>Story {page_id}.</p>"
        )
        return (
            page_id,
            f"http://a.test/{page_id:02}",
            f"<p>Menu</p>{story}<p>Imprint</p>",
        )

    pages_df = corpus([make_page(page_id) for page_id in range(42)], PAGES.schema)
    actual = extract_page_texts(pages_df, slice_pages=10**6)
    assert list(actual.values()) == ["Hot story.", "Hot story. Update."] * 20 + [
        "Story 40.",
        "Story 41.",
    ]
    assert extract_page_texts(pages_df, slice_pages=12) == actual


def test_many_longer_near_duplicates_do_not_prevent_pairing_with_distinct_page(corpus):
    stories = [f"Hot story.<p>Remark {i}." for i in range(61)]
    stories[0], stories[30] = "Another story.", "Hot story."
    rows = [
        (page_id, f"http://a.test/{page_id:02}", f"<p>Menu<p>{story}<p>Imprint")
        for page_id, story in enumerate(stories)
    ]
    pages_df = corpus(rows, PAGES.schema)
    actual = extract_page_texts(pages_df, slice_pages=10**6)
    assert list(actual.values()) == [story.replace("<p>", " ") for story in stories]
    assert extract_page_texts(pages_df, slice_pages=12) == actual


def test_preserves_article_text_regardless_of_near_duplicate_count(corpus):
    story = prose(1).replace("\n", "<p>")
    rows = []
    expected = {}
    for num_variants, layout, num_distinct in product(
        (2, 5, 50), ("<article>{}</article>", "<div>{}</div>"), (0, 6)
    ):
        host = f"http://site{len(rows)}.test"
        bodies_by_path = {
            f"/{num_variants}?utm={i}": f"{story}<p>{i} views"
            for i in range(num_variants)
        }
        bodies_by_path |= {f"/{i}0x": prose(10 + i, 20) for i in range(num_distinct)}
        for path, body in bodies_by_path.items():
            has_menu = not num_distinct and "div" in layout
            expected[len(rows)] = "Menu " * has_menu + body.replace("<p>", " ")
            rows.append((len(rows), host + path, "<p>Menu</p>" + layout.format(body)))
    assert extract_page_texts(corpus(rows, PAGES.schema), slice_pages=16) == expected


def test_pairing_and_line_removal_match_reference_implementation(corpus):
    def are_near_duplicates(left, right):
        prose_lengths = [
            sum(len(line) for line in lines if line[-1] == ".")
            for lines in (left, right, {*left} & {*right})
        ]
        return 2 * prose_lengths[2] >= min(prose_lengths[:2])

    def find_neighbour_outside_run(index, step):
        while 0 <= index + step < len(site_pages) and are_near_duplicates(
            site_pages[index][1], site_pages[index + step][1]
        ):
            index += step
        return site_pages[index + step : index + step + 1] if index + step >= 0 else []

    # Line order is the same on every page, so the lines two pages share are their longest common subsequence.
    rng = random.Random(1)
    line_pool = ["Menu", "News", *(f"Sentence {i * 7**i}." for i in range(7)), "Top"]
    paths = sorted({"/" + "".join(rng.choices("ab/", k=7)) for _ in range(500)})
    site_pages = [
        (path, [line for line in line_pool if rng.random() < 0.3] + [f"{path}."])
        for path in paths
    ]
    expected = []
    for index, (path, lines) in enumerate(site_pages):
        candidates = [
            page
            for step in (-1, 1)
            for page in find_neighbour_outside_run(index, step)
            if not are_near_duplicates(lines, page[1])
        ]
        partner_path, partner_lines = max(
            candidates,
            key=lambda page: len(commonprefix([path, page[0]])),
            default=(None, []),
        )
        expected.append(
            (
                index,
                " ".join(line for line in lines if line not in partner_lines),
                partner_path and f"x://a{partner_path}",
            )
        )
    pages_df = corpus(
        [
            (index, f"x://a{path}", "<p>".join(lines))
            for index, (path, lines) in enumerate(site_pages)
        ],
        PAGES.schema,
    )
    assert (
        collect_rows(extract_main_text(pages_df, 40), "page_id", "text", "partner_url")
        == expected
    )
