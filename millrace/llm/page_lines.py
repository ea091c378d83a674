"""Split an HTML page into text lines and classify each line's role from the surrounding markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace
from enum import IntEnum
from html.parser import HTMLParser

# Standard HTML element names, grouped by how they affect text extraction.
NON_CONTENT_TAGS = {
    "script",
    "style",
    "title",
    "noscript",
    "template",
    "svg",
    "iframe",
    "button",
    "select",
    "textarea",
}
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
FURNITURE = {"nav", "menu", "header", "footer", "aside", "dialog"}
BLOCK_TAGS = FURNITURE | {
    "html",
    "body",
    "main",
    "article",
    "section",
    "div",
    "center",
    "p",
    "br",
    "hr",
    "pre",
    "blockquote",
    "address",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "table",
    "caption",
    "tr",
    "th",
    "td",
    "figure",
    "figcaption",
    "details",
    "summary",
    "form",
    "fieldset",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
}
# Tokens in a class, id or role attribute that indicate boilerplate around an article.
COMMENT_NAMES = {"comment", "comments", "reply", "replies"}
BOILERPLATE_NAMES = COMMENT_NAMES | {
    "nav",
    "navbar",
    "navigation",
    "menu",
    "breadcrumb",
    "breadcrumbs",
    "pagination",
    "masthead",
    "banner",
    "footer",
    "contentinfo",
    "sidebar",
    "complementary",
    "widget",
    "related",
    "share",
    "social",
    "cookie",
    "cookies",
    "consent",
    "notice",
    "popup",
    "modal",
    "newsletter",
    "ad",
    "ads",
    "advert",
    "advertisement",
    "sponsor",
    "sponsored",
    "promo",
    "header",
    "topbar",
    "subscribe",
    "adverts",
    "advertising",
}
# A line at least this long counts as prose even without a full stop.
PROSE_CHARS = 80
_IGNORED_NAME_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|(?:entry|post|article)[-_]+header|comments[-_](?:open|closed)"
)
_WHITE_SPACE = re.compile(r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+")


class LineRole(IntEnum):
    """The role of a line, inferred from its markup."""

    FURNITURE = 0
    """Boilerplate: a menu, header, footer, sidebar, notice, advert, form, comment or bare link outside the article."""
    UNMARKED = 1
    HEADLINE = 2
    """A first-level heading with no other role."""
    ARTICLE = 3
    """Inside ``article`` or ``main``."""


def extract_page_lines(html: str) -> list[tuple[str, LineRole]]:
    """Return visible text blocks and their roles in page order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    parser.find_layouts()
    return list(map(_build_line, parser.blocks))


def is_prose(line: str) -> bool:
    """Return whether a line looks like prose rather than a label or menu entry."""
    return len(line) >= PROSE_CHARS or line.endswith((".", "。"))


@dataclass(slots=True)
class _BoilerplateCandidate:
    """A form, or an element whose class, id or role suggests boilerplate. May be reclassified as a layout wrapper."""

    outer: _BoilerplateCandidate | None
    is_comments: bool
    wraps_article: bool = False
    prose: int = 0
    is_layout: bool = False


@dataclass(slots=True)
class _OpenElement:
    """An open element. Each flag is set by the element itself or inherited from an ancestor."""

    tag: str
    unseen: bool = False
    furniture: bool = False
    suspect: _BoilerplateCandidate | None = None
    article: bool = False
    link: bool = False
    headline: bool = False

    @property
    def is_ruled_out(self) -> bool:
        return self.furniture or (
            self.suspect is not None and not self.suspect.is_layout
        )


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[list[tuple[str, _OpenElement]]] = []
        self._suspects: list[_BoilerplateCandidate] = []
        self._articles: list[_OpenElement] = []
        self._open = [_OpenElement("")]
        self._open_tags = Counter()
        self._parts: list[tuple[str, _OpenElement]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._close("p")
        if tag in ("li", "dt", "dd", "th", "td") and self._open[-1].tag == tag:
            self._close(tag)
        parent, attributes = self._open[-1], dict(attrs)
        is_main = tag == "main" or attributes.get("role") == "main"
        if (parent.suspect or parent.furniture) and (
            is_main or (tag == "h1" and parent.article)
        ):
            # Ancestors of the article are layout wrappers regardless of their names. Boilerplate tags around ``main``
            # are assumed to have been left unclosed.
            for element in self._open:
                if element.suspect:
                    element.suspect.is_layout = True
            self._open = [
                replace(
                    ancestor, suspect=None, furniture=ancestor.furniture and not is_main
                )
                for ancestor in self._open
            ]
            parent = self._open[-1]
        names = (
            set()
            if tag in ("html", "body", "main")
            else _extract_name_tokens(attributes)
            - ({"header"} if parent.article else set())
        )
        candidate = parent.suspect
        if tag == "form" or not BOILERPLATE_NAMES.isdisjoint(names):
            self._suspects.append(
                candidate := _BoilerplateCandidate(
                    candidate, not COMMENT_NAMES.isdisjoint(names)
                )
            )
        new_element = _OpenElement(
            tag,
            unseen=parent.unseen or tag in NON_CONTENT_TAGS or "hidden" in attributes,
            furniture=parent.furniture
            or (tag in FURNITURE and not (tag == "header" and parent.article)),
            suspect=candidate,
            article=parent.article or is_main or tag == "article",
            link=tag == "a" or (parent.link and tag not in BLOCK_TAGS),
            headline=tag == "h1" or (parent.headline and tag not in BLOCK_TAGS),
        )
        if is_main or tag == "article":
            self._articles.append(new_element)
        if candidate and tag in ("article", "h1") and not new_element.furniture:
            candidate.wraps_article = True
        self._open.append(new_element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        """Flush the text buffered since the last block boundary as a line, unless it is blank."""
        if any(text.strip() for text, _ in self._parts):
            self.blocks.append(self._parts)
        self._parts = []

    def find_layouts(self) -> None:
        """Reclassify boilerplate candidates that contain most of the prose as layout wrappers, outermost first.

        Stops as soon as any article is outside boilerplate. A candidate qualifies if it wraps an article or headline
        and is not a comment section, or if the page has no prose outside boilerplate.
        """
        if not self._suspects or not all(
            element.is_ruled_out for element in self._articles
        ):
            return
        root = _BoilerplateCandidate(None, False, is_layout=True)
        for parts in self.blocks:
            if is_prose("".join(text for text, _ in parts).strip()):
                for text, element in parts:
                    if not element.furniture:
                        (element.suspect or root).prose += len(text)
        direct_prose_chars = [candidate.prose for candidate in self._suspects]
        retained_chars = root.prose + sum(
            candidate.prose for candidate in self._suspects if candidate.is_layout
        )
        for candidate in reversed(self._suspects):
            candidate.wraps_article &= not candidate.is_comments
            (candidate.outer or root).prose += candidate.prose
            (candidate.outer or root).wraps_article |= candidate.wraps_article
        for candidate, direct_chars in zip(
            self._suspects, direct_prose_chars, strict=True
        ):
            has_most_prose = (
                2 * candidate.prose > root.prose and (candidate.outer or root).is_layout
            )
            if has_most_prose and (candidate.wraps_article or not retained_chars):
                candidate.is_layout, retained_chars = (
                    True,
                    retained_chars + direct_chars,
                )
                if not all(element.is_ruled_out for element in self._articles):
                    return

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        n_open = self._open_tags[tag]
        while n_open and self._open_tags[tag] == n_open:
            self._open_tags[self._open.pop().tag] -= 1


def _extract_name_tokens(attributes: dict[str, str | None]) -> set[str]:
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role")))).lower()
    return (
        set(re.findall("[a-z]+", _IGNORED_NAME_PATTERN.sub("", names)))
        if names
        else set()
    )


def _build_line(parts: list[tuple[str, _OpenElement]]) -> tuple[str, LineRole]:
    """Return a block's text and role, dropping boilerplate embedded in other text, such as an inline advert."""
    role = max(_get_role(element) for text, element in parts if text.strip())
    fragments = (
        text
        for text, element in parts
        if role == LineRole.FURNITURE or not element.is_ruled_out
    )
    return _WHITE_SPACE.sub(" ", "".join(fragments)).strip(" "), role


def _get_role(element: _OpenElement) -> LineRole:
    if element.is_ruled_out or (
        element.link and not (element.article or element.headline)
    ):
        return LineRole.FURNITURE
    return (
        LineRole.ARTICLE
        if element.article
        else LineRole.HEADLINE if element.headline else LineRole.UNMARKED
    )
