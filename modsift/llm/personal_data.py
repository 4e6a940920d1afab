"""Detect and mask personally identifiable information (PII).

A pattern finds candidate spans, a validator such as a checksum confirms them, and context words raise or lower
their score. Each PII type is scanned independently for leftmost, non-overlapping matches. A span that fails
validation is dropped without retrying a shorter match. All patterns run in linear time.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import DataFrame

from modsift.llm.texts import make_row_udf, to_valid_utf8

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.25

WORD_PATTERN = re.compile(r"[^\W\d_]+")
DIGIT_PATTERN = re.compile("[0-9]")
EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# IBAN length by country in the Single Euro Payments Area (SEPA).
IBAN_LENGTHS = {
    "AD": 24,
    "AT": 20,
    "BE": 16,
    "BG": 22,
    "CH": 21,
    "CY": 28,
    "CZ": 24,
    "DE": 22,
    "DK": 18,
    "EE": 20,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "GI": 23,
    "GR": 27,
    "HR": 21,
    "HU": 28,
    "IE": 22,
    "IS": 26,
    "IT": 27,
    "LI": 21,
    "LT": 20,
    "LU": 20,
    "LV": 21,
    "MC": 27,
    "MT": 31,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "RO": 24,
    "SE": 24,
    "SI": 19,
    "SK": 24,
    "SM": 27,
    "VA": 22,
}
IBAN_COUNTRY_PATTERNS = (
    f"{country}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for country, length in IBAN_LENGTHS.items()
)
IBAN_PATTERN = rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join(IBAN_COUNTRY_PATTERNS)})\b"
# Check letters for Spanish identity numbers (DNI), indexed by the number modulo 23.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


class Span(NamedTuple):
    """A PII match from code point offset ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


def _extract_digits(found: str) -> str:
    return "".join(DIGIT_PATTERN.findall(found))


def passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def is_card(found: str) -> bool:
    return 13 <= len(number := _extract_digits(found)) <= 19 and passes_luhn(number)


def is_iban(found: str) -> bool:
    """Validate the ISO 7064 mod 97-10 checksum, mapping the letters A-Z to 10-35."""
    compact = found.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def is_french_insurance_number(found: str) -> bool:
    number, check_digits = divmod(int(_extract_digits(found)), 100)
    return check_digits == 97 - number % 97


def is_spanish_identity_number(found: str) -> bool:
    return found[-1] == DNI_LETTERS[int(_extract_digits(found)) % 23]


def is_social_security_number(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


def is_ipv4(found: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(found: str) -> bool:
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return False
    return True


def _make_regex_finder(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning backwards from each domain to avoid quadratic rescanning of long words."""
    lower_bound = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        lower_bound = domain.end() if start < domain.start() else domain.start() + 1


@dataclass(frozen=True)
class Recogniser:
    """Detects one PII type. ``supporting`` and ``opposing`` are space-separated context words.

    At the default threshold, a base score of 0.75 is reported in any context; one below 0.5 needs a supporting word.
    """

    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    supporting: str
    opposing: str = ""
    needs_digit: bool = True

    def spans(self, text: str) -> Iterator[Span]:
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
                words = set(WORD_PATTERN.findall(context.lower()))
                context_score = words.isdisjoint(
                    self.opposing.split()
                ) - words.isdisjoint(self.supporting.split())
                yield Span(
                    self.kind,
                    start,
                    end,
                    min(self.score + CONTEXT_WEIGHT * context_score, 1.0),
                )


IP_CONTEXT_WORDS = "ip address adresse dirección host client server login"
PHONE_CONTEXT_WORDS = "phone telephone tel call mobile cell fax telefon handy téléphone tél teléfono móvil"
PRODUCT_CONTEXT_WORDS = "order invoice serial isbn ean sku tracking part"
RECOGNISERS = (
    Recogniser(
        "email",
        _find_email_spans,
        bool,
        0.75,
        "email mail contact write kontakt courriel correo",
        "ssh scp git",
        False,
    ),
    Recogniser(
        "ip",
        _make_regex_finder(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
        is_ipv4,
        0.75,
        IP_CONTEXT_WORDS,
        "version section",
    ),
    Recogniser(
        "card",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9])+"),
        is_card,
        0.75,
        "card credit debit visa mastercard amex cvv expires karte kreditkarte carte tarjeta",
        PRODUCT_CONTEXT_WORDS,
    ),
    Recogniser(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        is_phone,
        0.75,
        PHONE_CONTEXT_WORDS,
        PRODUCT_CONTEXT_WORDS,
    ),
    Recogniser(
        "iban",
        _make_regex_finder(IBAN_PATTERN),
        is_iban,
        0.75,
        "iban bank account transfer konto compte cuenta",
    ),
    Recogniser(
        "local_phone",
        _make_regex_finder(
            r"(?<![\w+.(-])(?<![0-9)] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /.-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b"
        ),
        is_phone,
        0.25,
        PHONE_CONTEXT_WORDS,
        PRODUCT_CONTEXT_WORDS,
    ),
    Recogniser(
        "ipv6",
        _make_regex_finder(
            r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
        is_ipv6,
        0.5,
        IP_CONTEXT_WORDS,
    ),
    Recogniser(
        "us_ssn",
        _make_regex_finder(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        is_social_security_number,
        0.5,
        "ssn social security taxpayer",
        PRODUCT_CONTEXT_WORDS,
    ),
    Recogniser(
        "fr_nir",
        _make_regex_finder(r"\b[12](?: ?[0-9]){14}\b"),
        is_french_insurance_number,
        0.25,
        "nir insee sécurité sociale",
    ),
    Recogniser(
        "es_dni",
        _make_regex_finder(r"\b[0-9]{8}-?[A-Z]\b"),
        is_spanish_identity_number,
        0.5,
        "dni nif identidad",
        PRODUCT_CONTEXT_WORDS,
    ),
)


def personal_spans(
    text: str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return the PII spans in ``text``, ordered by recogniser and then by start offset."""
    has_digit = DIGIT_PATTERN.search(text) is not None
    applicable = (
        recogniser
        for recogniser in recognisers
        if has_digit or not recogniser.needs_digit
    )
    return [
        span
        for recogniser in applicable
        for span in recogniser.spans(text)
        if span.score >= min_score
    ]


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column without a shuffle. It is empty for null text, and spans of different types may overlap."""
    spans_udf = make_row_udf(
        partial(personal_spans, recognisers=recognisers, min_score=min_score),
        SPANS_TYPE,
    )
    return docs.withColumn("spans", spans_udf(to_valid_utf8()))


def mask_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace PII in ``text`` with type placeholders such as ``<EMAIL>``. Overlapping spans merge into the first."""

    def mask_text(text: str) -> str:
        parts, offset = [], 0
        for span in sorted(
            personal_spans(text, recognisers, min_score),
            key=lambda span: (span.start, -span.end),
        ):
            if span.start >= offset:
                parts += [text[offset : span.start], f"<{span.kind.upper()}>"]
            offset = max(offset, span.end)
        return "".join(parts) + text[offset:]

    return docs.withColumn("text", make_row_udf(mask_text, "string")(to_valid_utf8()))
