"""Tests for licence detection. The notices quote public licence text as test input; none applies to this file."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from modsift.llm.licenses import scan_licenses, scan_text
from modsift.llm.queries import document_licenses
from tests.llm.samples import collect_sorted, make_documents_df

BSD_HEADER = """
 * Copyright (c) 2020 Example. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice and this list.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software without permission.\n"
BSD_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software, as follows:

The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
LGPL = """# You can redistribute it and/or modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
# option) any later version. It is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."""


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        (
            BSD_HEADER + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_DISCLAIMER,
            ["BSD-2-Clause"],
        ),
        (
            BSD_HEADER
            + BSD_SOURCE_CLAUSE
            + BSD_BINARY_CLAUSE
            + BSD_ENDORSEMENT_CLAUSE
            + BSD_DISCLAIMER,
            ["BSD-3-Clause"],
        ),
        (
            BSD_HEADER + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_DISCLAIMER,
            ["All-Rights-Reserved"],
        ),
        (
            BSD_HEADER
            + BSD_SOURCE_CLAUSE
            + BSD_BINARY_CLAUSE
            + "Redistribution for money is forbidden. "
            + BSD_DISCLAIMER,
            ["All-Rights-Reserved"],
        ),
        (MIT, ["MIT"]),
        (LGPL, ["LGPL-2.1-or-later"]),
        ("SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0-or-later"]),
        ("SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
        ("released under the GPLv2", ["GPL-2.0-only"]),
        ("released under the GPL", ["GPL"]),
        (
            "It is subject to the terms of the Mozilla Public License, v. 2.0. If not, ask.",
            ["MPL-2.0"],
        ),
        (
            "Licenced under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Licence",
            ["CC-BY-NC-SA-3.0"],
        ),
        ("License: MIT. The logo is available under CC BY-SA.", ["MIT", "CC-BY-SA"]),
        ("This is not licensed under the MIT License.", []),
        ("We compared the MIT License with the Apache License, Version 2.0.", []),
    ],
)
def test_detects_licenses_from_ordered_sentences(text, licenses):
    assert [match[0] for match in scan_text(text)[1]] == licenses


def test_legal_keyword_prefilter_does_not_change_results(monkeypatch):
    grant_phrases = [
        "Distributed under the",
        "Released under",
        "Available\nunder\n",
        "Subject  to",
        "GOVERNED BY",
        "License:",
    ]
    license_names = [
        "MPL 2.0",
        "EPL-2.0",
        "ISC",
        "MIT",
        "CC_BY 4.0",
        "CC0",
        "Apache 2",
        "3-clause BSD",
        "GPLv3",
    ]
    notices = [
        f"{phrase} {name}." for phrase in grant_phrases for name in license_names
    ]
    texts = [
        *notices,
        BSD_HEADER,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        BSD_DISCLAIMER,
        MIT,
        LGPL,
        "(C) 2020 Example.",
        "© 2020 Example.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "It is in the public domain.",
        "This is free and unencumbered software.",
        "See the GPL for more details.",
        "You should have received a copy of the LGPL.",
        "No name may be used to endorse or promote products derived from this software.",
        "All advertising materials mentioning features or use of this software must display this.",
    ]
    results = list(map(scan_text, texts))
    assert all(licenses for _, licenses in results[: len(notices)]) and all(
        sentences for sentences, _ in results
    )
    monkeypatch.setattr("modsift.llm.licenses._has_legal_word", lambda text: True)
    assert results == list(map(scan_text, texts))


def test_span_covers_all_sentences_matched_by_rule():
    text = f"İ😀 says so.  {MIT} Then prose goes on."
    sentence_ids, [(_, _, start, end)] = scan_text(text)
    assert (
        sentence_ids == ["mit-permission", "mit-notice", "mit-as-is"]
        and text[start:end] == MIT
    )


def test_scan_handles_edge_case_rows_and_reports_strictest_terms(spark):
    dual_license_text = "Released under the MIT License. Licensed under CC BY-NC 4.0."
    rows = [
        (1, None),
        (2, ""),
        (3, dual_license_text),
        (3, dual_license_text),
        (4, "word " * 200_000 + MIT),
        (None, "Ask for a licence."),
    ]
    assert collect_sorted(
        scan_licenses(make_documents_df(spark, rows)), "doc_id", "terms", "scan"
    ) == [
        (None, "unknown", "mine"),
        (1, "none", "mine"),
        (2, "none", "mine"),
        (3, "restricted", "mine"),
        (3, "restricted", "mine"),
        (4, "permissive", "mine"),
    ]
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_query_matches_license_notices_in_sample_data(spark, tables):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0-only": "licensed under the GNU General Public License, version 3",
        "MIT": "Released under the MIT",
    }
    expected = [
        (
            doc["doc_id"],
            ",".join(
                name
                for name, notice in notices.items()
                if notice in (doc["text"] or "")
            ),
        )
        for doc in pq.read_table(f"{tables}/documents.parquet").to_pylist()
    ]
    assert collect_sorted(
        document_licenses(spark, tables), "doc_id", "licenses"
    ) == sorted(expected)
