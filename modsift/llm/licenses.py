"""Detect licences by sentence matching (German, Manabe and Inoue, 2010).

Sentences containing a legal keyword are normalised and mapped to identifiers of known licence sentences.
Rules then match sequences of these identifiers, most specific rule first, and consume the ones they match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, size, when

from modsift.llm.texts import make_row_udf, to_valid_utf8
from modsift.operators.partitioning import unique_column_name

# Ordered from most to least permissive.
LICENSE_CATEGORIES = PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, RESERVED = (
    "public-domain",
    "permissive",
    "copyleft",
    "restricted",
    "reserved",
)
UNKNOWN = "unknown"
FINDING_TYPE = "struct<license: string, terms: string, start: int, end: int>"
SCAN_TYPE = f"struct<sentences: array<string>, found: array<{FINDING_TYPE}>>"

# Every pattern in SENTENCE_PATTERNS requires one of these in the raw text, regardless of spacing or punctuation.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "(c)",
    "rights",
    "rechte",
    "droits",
    "derechos",
    "domain",
    "unencumbered",
    "gpl",
    "under",
    "subject",
    "governed",
    "permission",
    "redistribut",
    "warrant",
    "advertising",
    "endorse",
)
SENTENCE_BREAK_PATTERN = re.compile(r"[.!?]\s(?![0-9])|\n[^\w\n]*\n")
# Substitutions that normalise spelling variants, applied in order.
NORMALISATION_RULES = tuple(
    (re.compile(pattern), replacement)
    for pattern, replacement in (
        (r"licenc", "licens"),
        (r"©|\(c\)", " copyright "),
        (r"[^\w.]|_|\.(?![0-9])|(?<![0-9])\.", " "),
        (r"(?:\b|(?<=gpl))v(?:ersion)? *(?=[0-9])", " "),
        (r"\.0\b", ""),
        (r" +", " "),
        (r"(?:gnu )?affero general public license|gnu agpl", "agpl"),
        (r"(?:gnu )?(?:lesser|library) general public license|gnu lgpl", "lgpl"),
        (r"(?:gnu )?general public license|gnu gpl", "gpl"),
        (r"mozilla public license", "mpl"),
        (r"eclipse public license", "epl"),
        (r"creative commons attribution", "cc by"),
        (r"non ?commercial", "nc"),
        (r"share ?alike", "sa"),
        (r"no ?deriv\w+", "nd"),
    )
)

# Match a licence name only in a grant statement, not in a passing mention or a negation.
GRANT_PATTERN = (
    r"(?:(?<!not )(?<!never )(?<!longer )(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"|subject to|governed by|license identifier|^license) (?:the terms of )?(?:the |an? )?"
)
GNU_VERSION_PATTERN = r"(?: license)?(?: as published by the free software foundation)?(?: either)? (?P<version>2\.1|[123])"
OR_LATER_PATTERN = r"(?: of the license)? or (?:at your option )?(?:any )?later"
# Known sentence patterns by identifier. Placeholders in an identifier are filled from the pattern's named groups.
SENTENCE_PATTERNS = {
    identifier: re.compile(rf"\b(?:{pattern})\b")
    for identifier, pattern in {
        "copyright": r"copyright (?:19|20)[0-9]{2}",
        "all-rights-reserved": (
            r"all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
        ),
        "public-domain": r"(?<!not )(?:released|dedicated|placed|is) (?:in|into|to) the public domain",
        "unlicense-text": r"this is free and unencumbered software",
        "grant-{name}": GRANT_PATTERN + r"(?P<name>mit|isc|cc0|unlicense)",
        "grant-{name}-{version}": GRANT_PATTERN
        + r"(?P<name>apache|mpl|epl)(?: software)?(?: license)? (?P<version>1\.1|[12])",
        "grant-bsd-{clauses}": GRANT_PATTERN
        + r"(?=bsd|. clause bsd)(?:bsd )?(?P<clauses>[234]) clause",
        "grant-{name}-{version}-only": GRANT_PATTERN
        + rf"(?P<name>[al]?gpl){GNU_VERSION_PATTERN}(?!\.|{OR_LATER_PATTERN})",
        "grant-{name}-{version}-or-later": GRANT_PATTERN
        + rf"(?P<name>[al]?gpl){GNU_VERSION_PATTERN}{OR_LATER_PATTERN}",
        "grant-{name}-any": GRANT_PATTERN
        + rf"(?P<name>[al]?gpl)(?!{GNU_VERSION_PATTERN})",
        "grant-{name}{version}": GRANT_PATTERN
        + r"(?P<name>cc by(?: nc)?(?: sa| nd)?)(?P<version> 2\.5| [1-4]|)",
        "apache-compliance": r"you may not use this file except in compliance with the license",
        "apache-copy": r"you may obtain a copy of the license at",
        "apache-as-is": r"distributed on an as is basis without warranties or conditions of any kind",
        "gnu-no-warranty": r"distributed in the hope that it will be useful but without any warranty",
        "gnu-details": r"see the [al]?gpl for more details",
        "gnu-copy": r"you should have received a copy of the [al]?gpl",
        "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
        "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies",
        "mit-as-is": r"the software is provided as is without warranty of any kind",
        "isc-permission": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
        "isc-as-is": r"the software is provided as is and the authors? disclaims? all warranties",
        "bsd-permission": r"redistribution and use in source and binary forms with or without modification",
        "bsd-source": r"redistributions of source code must retain the above copyright notice",
        "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
        "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
        "bsd-endorsement": r"be used to endorse or promote products derived from this software",
        "bsd-as-is": r"this software is provided by .{1,120}? as is and any express(?:ed)? or implied warranties",
    }.items()
}


class LicenseRule(NamedTuple):
    """A licence and its ordered, space-separated sentence identifiers. A ``?`` suffix marks one as optional."""

    license: str
    terms: str
    sentences: str


class Sentence(NamedTuple):
    identifier: str
    start: int
    end: int


def _build_creative_commons_rule(conditions: str, version: str) -> LicenseRule:
    category = (
        RESTRICTED
        if "NC" in conditions or "ND" in conditions
        else COPYLEFT if "SA" in conditions else PERMISSIVE
    )
    return _build_grant_rule(f"CC-{conditions}{version}", category)


def _build_grant_rule(name: str, category: str, followed_by: str = "") -> LicenseRule:
    return LicenseRule(
        name, category, f"grant-{name.lower().replace('.0', '')} {followed_by}"
    )


GNU_LICENSES = (
    "AGPL-3.0",
    "GPL-1.0",
    "GPL-2.0",
    "GPL-3.0",
    "LGPL-2.0",
    "LGPL-2.1",
    "LGPL-3.0",
)
GNU_NOTICE = "gnu-no-warranty? gnu-details? gnu-copy?"
BSD_CONDITIONS = "all-rights-reserved? bsd-permission bsd-source bsd-binary"
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        f"{BSD_CONDITIONS} bsd-advertising bsd-endorsement bsd-as-is",
    ),
    LicenseRule(
        "BSD-3-Clause", PERMISSIVE, f"{BSD_CONDITIONS} bsd-endorsement bsd-as-is"
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, f"{BSD_CONDITIONS} bsd-as-is"),
    *(
        LicenseRule(f"BSD-{clauses}-Clause", PERMISSIVE, f"grant-bsd-{clauses}")
        for clauses in (2, 3, 4)
    ),
    LicenseRule("MIT", PERMISSIVE, "mit-permission mit-notice mit-as-is?"),
    LicenseRule("MIT-0", PERMISSIVE, "mit-permission mit-as-is"),
    LicenseRule("ISC", PERMISSIVE, "isc-permission isc-as-is"),
    _build_grant_rule("MIT", PERMISSIVE),
    _build_grant_rule("ISC", PERMISSIVE),
    _build_grant_rule("Apache-1.1", PERMISSIVE),
    _build_grant_rule(
        "Apache-2.0", PERMISSIVE, "apache-compliance? apache-copy? apache-as-is?"
    ),
    *(
        _build_grant_rule(f"{name}-{scope}", COPYLEFT, GNU_NOTICE)
        for name in GNU_LICENSES
        for scope in ("only", "or-later")
    ),
    *(
        LicenseRule(name, COPYLEFT, f"grant-{name.lower()}-any {GNU_NOTICE}")
        for name in ("AGPL", "GPL", "LGPL")
    ),
    *(
        _build_grant_rule(name, COPYLEFT)
        for name in ("EPL-1.0", "EPL-2.0", "MPL-1.1", "MPL-2.0")
    ),
    *(
        _build_creative_commons_rule(conditions, version)
        for conditions in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("", "-1.0", "-2.0", "-2.5", "-3.0", "-4.0")
    ),
    LicenseRule("CC0-1.0", PUBLIC_DOMAIN, "grant-cc0"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "unlicense-text public-domain"),
    _build_grant_rule("Unlicense", PUBLIC_DOMAIN),
    LicenseRule("Public-Domain", PUBLIC_DOMAIN, "public-domain"),
    LicenseRule("All-Rights-Reserved", RESERVED, "copyright? all-rights-reserved"),
)


def normalise(sentence: str) -> str:
    sentence = sentence.lower()
    for pattern, replacement in NORMALISATION_RULES:
        sentence = pattern.sub(replacement, sentence)
    return sentence.strip()


def _has_legal_word(text: str) -> bool:
    lowered = text.lower()
    return any(keyword in lowered for keyword in LEGAL_KEYWORDS)


def find_legal_sentences(text: str) -> Iterator[Sentence]:
    """Yield known sentences in order, marking others that mention licensing or redistribution as ``UNKNOWN``."""
    if not _has_legal_word(text):
        return
    for start, end in pairwise(
        [
            0,
            *(match.end() for match in SENTENCE_BREAK_PATTERN.finditer(text)),
            len(text),
        ]
    ):
        sentence = text[start:end]
        if _has_legal_word(sentence):
            normalised = normalise(sentence)
            matches = sorted(
                (
                    match.start(),
                    identifier.format(**match.groupdict()).replace(" ", "-"),
                )
                for identifier, pattern in SENTENCE_PATTERNS.items()
                for match in pattern.finditer(normalised)
            )
            fallback = (
                [UNKNOWN]
                if "licens" in normalised or "redistribut" in normalised
                else []
            )
            for identifier in [identifier for _, identifier in matches] or fallback:
                yield Sentence(
                    identifier,
                    end - len(sentence.lstrip()),
                    start + len(sentence.rstrip()),
                )


def _find_match_end(
    rule_identifiers: Sequence[str], identifiers: Sequence[str | None], position: int
) -> int | None:
    for identifier in rule_identifiers:
        if position < len(identifiers) and identifiers[position] == identifier.rstrip(
            "?"
        ):
            position += 1
        elif not identifier.endswith("?"):
            return None
    return position


def scan_text(
    text: str, rules: Sequence[LicenseRule] = LICENSE_RULES
) -> tuple[list[str], list[tuple[str, str, int, int]]]:
    """Return the sentence identifiers and detected licences (with category and code point span), in text order."""
    sentences = list(find_legal_sentences(text))
    identifiers = [sentence.identifier for sentence in sentences]
    unmatched, findings = list(identifiers), []
    for rule in rules if sentences else ():
        rule_identifiers = rule.sentences.split()
        for start in range(len(sentences)):
            if (
                end := _find_match_end(rule_identifiers, unmatched, start)
            ) is not None and end > start:
                findings.append(
                    (
                        rule.license,
                        rule.terms,
                        sentences[start].start,
                        sentences[end - 1].end,
                    )
                )
                unmatched[start:end] = [None] * (end - start)
    return identifiers, sorted(findings, key=lambda finding: finding[2:])


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = LICENSE_RULES
) -> DataFrame:
    """Add ``license_sentences``, ``licenses`` and ``terms`` (the strictest category) to every row, without a shuffle.

    ``terms`` is 'unknown' if legal sentences are found but no rule matches, and 'none' if none are found,
    as with null or empty text. A licence that appears twice is listed twice, once per span.
    """
    scan_col = unique_column_name("scan", docs)
    sentences = col(f"{scan_col}.sentences")
    findings = col(f"{scan_col}.found")
    category_exprs = (
        when(array_contains(findings["terms"], category), category)
        for category in reversed(LICENSE_CATEGORIES)
    )
    strictest_category = coalesce(
        *category_exprs, when(size(sentences) > 0, UNKNOWN).otherwise("none")
    )
    return (
        docs.withColumn(
            scan_col,
            make_row_udf(partial(scan_text, rules=rules), SCAN_TYPE)(to_valid_utf8()),
        )
        .withColumns(
            {
                "license_sentences": sentences,
                "licenses": findings,
                "terms": strictest_category,
            }
        )
        .drop(scan_col)
    )
