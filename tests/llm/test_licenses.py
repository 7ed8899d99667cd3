"""Test license scanning against a brute-force comparison of every text with every template."""

import re
from functools import cache

import pytest

from allotra.llm.license_templates import TEMPLATES, Template
from allotra.llm.licenses import WINDOW_SIZE, compute_num_bands, scan_licenses
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    prose,
    has_no_python_udfs,
)
from tests.support import records, count_shuffled_text_rows

NOTICES = {
    "Released under the MIT License.": ["MIT"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "LICENSED UNDER\nCC BY-NC 4.0": ["CC-BY-NC-4.0"],
    "under the GNU General Public License, version 3. All rights reserved": [
        "GPL-3.0",
        "LicenseRef-All-Rights-Reserved",
    ],
    "The GNU General Public License comes in more than one version.": [],
    "All seats reserved, all rights waived.": [],
}

AGPL_HEADER = """
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Affero General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU Affero General Public License for more details.
"""
LGPL_HEADER = """
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
"""
GPL_HEADER = """
;; GNU Emacs is free software: you can redistribute it and/or modify
;; it under the terms of the GNU General Public License as published by
;; the Free Software Foundation, either version 3 of the License, or
;; (at your option) any later version.
"""
HEADERS = {
    AGPL_HEADER: ["AGPL-3.0"],
    LGPL_HEADER: ["LGPL-2.1"],
    LGPL_HEADER.replace("2.1", "3"): ["LGPL-3.0"],
    GPL_HEADER: ["GPL-3.0"],
    GPL_HEADER.replace("3", "2"): ["GPL-2.0"],
    GPL_HEADER + LGPL_HEADER: ["GPL-3.0", "LGPL-2.1"],
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0; additional "
    "terms may apply.": ["CC-BY-SA-4.0"],
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International "
    "License.": ["CC-BY-ND-4.0"],
    "// SPDX-License-Identifier: MIT": ["MIT"],
    "/* SPDX-License-Identifier: GPL-2.0-or-later */": ["GPL-2.0"],
    "# SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
    "# SPDX-License-Identifier: CC-BY-NC-SA-4.0": [],
}


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def contains_phrase(text, phrase):
    words = tokenize_words(text)
    phrase_words = tokenize_words(phrase)
    return any(
        words[i : i + len(phrase_words)] == phrase_words for i in range(len(words))
    )


@cache
def shingles(text):
    words = tokenize_words(text)
    return set(zip(words, words[1:], words[2:]))


def expected_matches(text, min_containment=0.8):
    text_shingles = shingles(text)
    scored = (
        (
            license_id,
            i,
            len(text_shingles & shingles(template_text)) / len(shingles(template_text)),
        )
        for i, (license_id, template_text, _) in enumerate(TEMPLATES)
    )
    candidates = (match for match in scored if match[2] >= min_containment)
    return sorted(
        match
        for match in candidates
        if contains_phrase(text, TEMPLATES[match[1]].required)
    )


def test_matches_equal_brute_force_at_any_notice_offset(spark):
    texts = [*NOTICES, prose(1, 30_000) + " all rights reserved"]
    for i, template in enumerate(TEMPLATES):
        texts += [
            f"{prose(i, offset)} {template.text} {prose(offset, 9)}"
            for offset in range(7)
        ]
        texts += [
            replace_random_words(template.text.replace("/", "/ "), seed, 1 + seed % 2)
            for seed in range(4)
        ]
    rows = [*enumerate(texts), *edge_case_rows()]
    scanned_df = scan_licenses(
        make_documents_df(spark, rows, licenses="mine", doc="also mine")
    )
    actual = records(scanned_df)

    assert len(actual) == len(rows) and has_no_python_udfs(scanned_df)
    for row in actual:
        matches = [tuple(match.values()) for match in row["license_matches"]]
        assert matches == expected_matches(row["text"])
        assert row["licenses"] == NOTICES.get(
            row["text"], sorted({match[0] for match in matches})
        )
        assert (row["orig_licenses"], row["doc"]) == ("mine", "also mine")
    assert any(m["containment"] < 1 for row in actual for m in row["license_matches"])


def test_real_headers_match_exact_license_and_not_related_licenses(spark):
    actual = records(scan_licenses(make_documents_df(spark, list(enumerate(HEADERS)))))
    assert {row["text"]: row["licenses"] for row in actual} == HEADERS


def test_num_bands_is_determined_by_worst_case_template():
    num_bands = compute_num_bands([1, 40], 0.8, 1e-6)
    assert (
        (1 - 1 / WINDOW_SIZE) ** num_bands
        <= 1e-6
        < (1 - 1 / WINDOW_SIZE) ** (num_bands - 1)
    )
    assert compute_num_bands([40], 0.8, 1e-6) < 15


def test_handles_empty_input_and_rejects_template_without_shingles(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="three|3 words"):
        scan_licenses(make_documents_df(spark, []), [Template("X", "too short")])


def test_shuffles_only_matching_documents(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(doc_id, prose(doc_id, 20)) for doc_id in range(300)]
    scanned_df = scan_licenses(
        make_documents_df(spark, [*rows, (None, "Released under the MIT License.")])
    )
    assert sorted(row["licenses"] for row in records(scanned_df)) == [[]] * 300 + [
        ["MIT"]
    ]
    assert count_shuffled_text_rows(scanned_df) < 10
