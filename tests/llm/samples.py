"""Small corpora shared by the tests. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random

DOCS_SCHEMA = "doc_id bigint, text string"
# Intermediate and output column names used by the operators.
CONFLICTING_COLUMNS = (
    "doc_key",
    "row",
    "fingerprint",
    "kept",
    "digest",
    "body",
    "holder",
    "count",
    "score",
    "length",
    "spans",
    "label",
    "key",
    "held_out",
    "n_words",
    "ids",
    "host",
    "path",
    "gram",
    "rule",
    "slice",
    "copies",
)


def prose(seed: int, words: int = 60, per_line: int = 20) -> str:
    """Generate text from random syllables, one sentence per line."""
    rng = random.Random(seed)
    syllables = (
        "ka",
        "lo",
        "mi",
        "ne",
        "ru",
        "sta",
        "tion",
        "é",
        "ber",
        "on",
        "wi",
        "th",
    )
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + per_line]).capitalize() + "."
        for i in range(0, words, per_line)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "ÉCOLE école İ ß ΟΔΟΣ é ́a 😀😀 日本語 no break \x1c\x85  nul\x00byte ▁ <|endoftext|> it's 12",
    "la la la la la la la la la la la la",
    "Same line.\n\nSame line.\r\nSame line.\n \n \nSame line.",
    "x" * 30_000,
    prose(1),
    prose(1),
    prose(1).replace(" ", "  "),
    prose(1).upper(),
    prose(2, 40_000),
)
EDGE_CASE_DOCS = [(10 - 3 * i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
# A null id, a duplicate row, and an id shared by two different texts.
INVALID_ID_DOCS = [
    (None, prose(3)),
    (50, prose(3)),
    (51, prose(4)),
    (51, prose(4)),
    (52, prose(5)),
    (52, prose(6)),
]
