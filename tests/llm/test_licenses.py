"""Tests for patience alignment and license scanning."""

from functools import cache
from importlib.resources import files
from itertools import combinations
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barhouse.llm import licenses
from barhouse.llm.license_templates import TEMPLATES, Template
from barhouse.llm.licenses import LicenseScanner, scan_licenses
from barhouse.llm.patience import align, longest_increasing
from barhouse.llm.queries import license_scan
from barhouse.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_text,
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


@cache
def scanner_of(templates):
    return LicenseScanner(templates, 0.8)


def scan(text, templates=TEMPLATES):
    return scanner_of(tuple(templates)).scan(Texts.of([text.encode()]))[0]


def read_license_text(name):
    return (files("barhouse.llm") / "license_texts" / f"{name}.txt").read_text("utf-8")


def ascends(values):
    return all(a < b for a, b in zip(values, values[1:]))


@given(st.lists(st.integers(0, 20), unique=True, max_size=9))
def test_longest_increasing_subsequence_matches_brute_force_length(values):
    subsequence = longest_increasing(list(enumerate(values)))
    lengths = (
        n for n in range(len(values) + 1) if any(map(ascends, combinations(values, n)))
    )
    assert len(subsequence) == max(lengths) and all(map(ascends, zip(*subsequence)))


@given(st.text("abcdefg", max_size=20), st.text("abcdefg", max_size=20))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs) and all(
        map(ascends, zip(*pairs))
    )


def test_aligns_words_that_are_unique_only_within_a_gap():
    assert align("1a2X3a4", "5a6X7a8") == [(1, 1), (3, 3), (5, 5)]
    assert align("cab", "abc") == [(1, 0), (2, 1)]


def test_each_template_matches_fully_and_is_distinguished_from_similar_licenses():
    for template in TEMPLATES:
        text = (
            f"é {generate_text(1, 30)}\n{template.text.upper()}\n{generate_text(2, 30)}"
        )
        [(name, coverage, start, end)] = scan(text)
        assert (name, coverage) == (template.license, 1)
        assert text.encode()[start:end].decode() == template.text.upper().rstrip(".")


def test_edited_license_matches_partially_but_halved_or_reversed_text_does_not():
    text = TEMPLATES[0].text
    for seed in range(20):
        [(name, coverage, _, _)] = scan(
            f"{generate_text(1, 50)} {apply_random_edits(text, seed, 8)} {generate_text(2, 50)}"
        )
        assert name == "MIT" and 0.8 <= coverage < 1
    assert scan(text[: len(text) // 2]) == scan(" ".join(reversed(text.split()))) == []


@pytest.mark.parametrize(
    ("name", "opening"),
    [("Apache-2.0", "1. Definitions"), ("GPL-2.0", "0. This License")],
)
def test_detects_license_terms_without_title_or_appendix(name, opening):
    text = read_license_text(name)
    terms = text[text.index(opening) : text.index("END OF TERMS")]
    assert [match[:2] for match in scan(terms)] == [(name, 1)]


def test_coverage_measures_license_body_not_title():
    text = read_license_text("Apache-2.0")
    shortened = (
        text[: text.index("3. Grant of Patent")]
        + text[text.index("4. Redistribution") :]
    )
    [(name, coverage, start, end)] = scan(shortened)
    assert (
        name == "Apache-2.0"
        and 0.85 < coverage < 0.95
        and end - start > 0.95 * len(shortened)
    )


def test_unknown_license_notice_does_not_match():
    assert scan("Released under the Example License. Some rights reserved.") == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("// SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1"]),
        ("<!-- SPDX-License-Identifier: CC-BY-NC-SA-4.0 -->", ["CC-BY-NC-SA-4.0"]),
        ("GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", ["LGPL-3.0"]),
        (
            "licensed under the GNU Library General Public License, version 2",
            ["LGPL-2.0"],
        ),
        (
            "licensed under the GNU Lesser General Public License, version 2",
            ["LGPL-2.0"],
        ),
        (
            "under a Creative Commons Attribution-NoDerivs 3.0 Unported License",
            ["CC-BY-ND-3.0"],
        ),
        (
            "under a Creative Commons Attribution-Share Alike 3.0 License",
            ["CC-BY-SA-3.0"],
        ),
        ("compare the GNU Affero General Public License, Version 3", []),
        ("SPDX-License-Identifier: Example-1.0", []),
    ],
)
def test_detects_spdx_tags_titles_and_older_versions_but_ignores_mentions(
    text, expected
):
    assert [match[0] for match in scan(text)] == expected


def test_detects_all_consecutive_notices():
    matches = scan("© 2020 “All rights reserved” " * 50 + " ".join(NOTICES))
    assert sorted(match[0] for match in matches) == sorted(
        [*NOTICES.values()] + ["All-Rights-Reserved"] * 50
    )


def test_supports_custom_templates():
    custom_templates = [Template("House", "only for use inside this house")]
    assert scan("only for use in this house", custom_templates) == [
        ("House", 5 / 6, 0, 26)
    ]


def test_alignment_count_is_bounded_for_long_repetitive_template():
    terms = generate_text(4, 3_000, n_distinct=800)
    text = f"{generate_text(1, 500)} {apply_random_edits(terms, 1, 100)} {generate_text(2, 500)}"
    with patch.object(licenses, "align", wraps=align) as align_spy:
        [(name, coverage, start, end)] = scan(text, [Template("Long", terms)])
    assert name == "Long" and 0.95 < coverage < 1 and end - start > 0.95 * len(terms)
    assert align_spy.call_count <= 4 * licenses.PLACINGS_PER_LENGTH


def test_consecutive_licenses_match_fully_at_any_offset():
    license_text = TEMPLATES[0].text
    for n_prefix_words in range(12):
        text = " ".join([generate_text(1, n_prefix_words), *[license_text] * 3])
        matches = [
            (name, coverage, text[start:end])
            for name, coverage, start, end in scan(text)
        ]
        assert matches == [("MIT", 1, license_text.rstrip("."))] * 3


def test_edge_case_texts_have_no_license_and_long_text_is_fully_scanned(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 300_000) + " Released under the MIT License",
    ]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts)).drop("text"))
    assert [tuple(row)[1:] for row in rows[:-1]] == [(None, 0.0, [])] * len(
        EDGE_CASE_TEXTS
    )
    assert (rows[-1].license, rows[-1].matches[0].end) == ("MIT", len(texts[-1]))


def test_query_detects_all_notices_found_by_substring_search(
    spark, sample_dir, sample_texts
):
    rows = collect_sorted_by_id(license_scan(spark, sample_dir))
    assert any(row.license for row in rows)
    for row, text in zip(rows, sample_texts, strict=True):
        full_matches = {match.license for match in row.matches if match.coverage == 1}
        assert {
            name for notice, name in NOTICES.items() if notice in text
        } <= full_matches
        assert "icense" in text or "reserved" in text or not row.matches
