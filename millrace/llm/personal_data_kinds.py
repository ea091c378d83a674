"""Personal data kinds: their candidate patterns, and the patterns and word lists used by the labelers.

Patterns use Java regex syntax. They use possessive quantifiers and match only from the start of a run, so that no
input causes quadratic backtracking or a stack overflow.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm import person_names
from millrace.llm.expressions import bind

STREET_TYPES = "Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd|Court|Way|Place"
MAIL_PROVIDERS = "gmail|yahoo|hotmail|outlook|icloud|proton|gmx|mail"
ROLE_MAILBOXES = "info|support|sales|admin|contact|noreply|no-reply|webmaster"
# Words indicating that the following number or code is not personal data.
NEGATIVE_CUES = "version|release|build|commit|checksum|md5|sha1|sha256|isbn|sku|order|invoice|serial|section|chapter"

_MAIL_CUES = "e-?mail|mailto|contact|write to|reach"
_PHONE_CUES = "phone|tel|telephone|telefon|téléphone|teléfono|mobile|cell|call|fax"


@dataclass(frozen=True)
class SpanKind:
    """Detection rules for one kind of span. Every field from ``strict`` on is a pattern; an empty one abstains."""

    name: str
    pattern: str
    screen: str
    """The name of a cheap check in ``PREFILTERS`` that a text must pass before it is searched."""
    valid: Callable[[Column], Column] | None = None
    """For a base kind, the validator that alone accepts or rejects a match. Other kinds use the classifier."""
    strict: str = ""
    """Regex labeler: values in the kind's usual format."""
    known: str = ""
    """Gazetteer labeler: values with a listed name, provider or prefix."""
    public: str = ""
    """Gazetteer labeler: values listed as public rather than personal."""
    cues: str = ""
    """Context labeler: preceding words that indicate the kind."""
    sequels: str = ""
    """Context labeler, if no cue precedes the value: following words that indicate the kind."""
    counter_sequels: str = ""
    """Context labeler, if no cue precedes the value: following words that indicate a different kind of entity."""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = digits.substr(-position, F.lit(1)).cast("int") * (
                2 - position % 2
            )
            return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return bind(_extract_digits(value), passes_luhn)


PREFILTERS: dict[str, Callable[[Column], Column]] = {
    "any": lambda text: F.lit(True),
    "digit": lambda text: text.rlike("[0-9]"),
    "at_sign": lambda text: text.contains("@"),
    "spelled_at": lambda text: text.contains("[at]") | text.contains("(at)"),
}

BASE_KINDS = (
    SpanKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "at_sign",
        valid=lambda value: F.lit(True),
        strict=r"\.[A-Za-z]{2,}\z",
        known=rf"@(?:{MAIL_PROVIDERS})|\.(?:com|org|net|edu|de|fr|es|uk)\z",
        public=rf"\A(?:{ROLE_MAILBOXES})@",
        cues=_MAIL_CUES,
    ),
    SpanKind(
        "ip",
        r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "digit",
        valid=_has_valid_octets,
        strict="[1-9][0-9]",
        public=r"\A(?:0|127|255)\.|\A(?:8\.8\.8\.8|1\.1\.1\.1)\z",
        cues="ip|host|client|login from",
    ),
    SpanKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "digit",
        valid=_is_card_number,
        strict=r"\A(?:[0-9]{15,16}|[0-9]{4}(?:[\x20-][0-9]{4}){3})\z",
        known=r"\A(?:4|5[1-5]|3[47]|6011)",
        cues="card|visa|mastercard|amex|karte|carte|tarjeta",
    ),
    SpanKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "digit",
        valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
        strict=r"\A\+[1-9]",
        known=r"\A\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
        cues=_PHONE_CUES,
    ),
)

LEARNED_KINDS = (
    SpanKind(
        "secret",
        r"[A-Za-z0-9](?<![\w-].)(?=[\w-]{7})(?:(?<=[0-9])(?=[0-9_-]*+[A-Za-z])|(?<![0-9])(?=[A-Za-z_-]*+[0-9]))[\w-]++",
        "digit",
        strict=r"\A(?:[0-9a-f]{32,}|[A-Z0-9]{20,}|(?=.*[a-z])(?=.*[A-Z])[\w-]{24,})\z",
        known=r"\A(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abp]-|sk[-_])",
        cues="password|passwd|pwd|passwort|secret|token|api[_ -]?key|bearer",
    ),
    SpanKind(
        "mailbox",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        "spelled_at",
        strict=r"[\[(]dot[\])]",
        known=rf"{MAIL_PROVIDERS}|\b(?:com|org|net|edu)\z",
        public=rf"\A(?:{ROLE_MAILBOXES})\b",
        cues=_MAIL_CUES,
    ),
    SpanKind(
        "telephone",
        r"[(0-9](?<![\w.+-].)[0-9]{2,4}+\)?[ .-][0-9]{3,4}+[ .-][0-9]{3,4}+(?![\w-])",
        "digit",
        strict=r"\A(?:\([2-9][0-9]{2}\) |[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}\z",
        public=r"\A\(?8(?:00|88|77|66)\b",
        cues=_PHONE_CUES,
    ),
    SpanKind(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "digit",
        strict=r"\A(?!000|666|9)...-(?!00)..-(?!0000)",
        cues="ssn|social security|tax id",
    ),
    SpanKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: [A-Z0-9]{4}){3,7}+(?: [0-9]{1,3})?(?!\w)",
        "digit",
        strict="[0-9]{4} [0-9]{4}",
        known=r"\A(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        cues="iban|account|konto|compte|cuenta",
    ),
    SpanKind(
        "birthdate",
        r"[0-9](?<![\w./-].)(?:[0-9]{3}-[01][0-9]-[0-3][0-9]|[0-9]?[./][0-3]?[0-9][./][12][0-9]{3})(?!\w)",
        "digit",
        cues="born|birth|birthday|dob|geboren|née?|nacid[oa]",
    ),
    SpanKind(
        "address",
        r"[0-9](?<![\w.,-].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,3}+",
        "digit",
        known=rf" (?:{STREET_TYPES})\b",
        cues="address|lives at|resides at|ship to",
    ),
    SpanKind(
        "name",
        person_names.CANDIDATE_PATTERN,
        "any",
        strict=person_names.SURNAME_PATTERN,
        known=person_names.GAZETTEER_PATTERN,
        cues=person_names.CUES,
        sequels=person_names.CUE_VERBS,
        counter_sequels=person_names.INSTITUTION_WORDS,
    ),
)
KINDS = BASE_KINDS + LEARNED_KINDS
