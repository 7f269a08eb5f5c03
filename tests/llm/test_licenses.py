from itertools import combinations, pairwise
from random import Random

import pytest

from tallyport.llm.license_notices import NOTICES, NoticeTemplate
from tallyport.llm.licenses import scan_licenses
from tallyport.llm.patience import align, longest_increasing_subsequence
from tests.builders import values
from tests.llm.corpora import make_corpus, make_edge_case_corpus, generate_text


def resolve_licenses(spark, texts: list[str], *scan_args) -> list[tuple]:
    rows = values(
        scan_licenses(make_corpus(spark, texts), *scan_args),
        "doc_id",
        "license",
        "coverage",
    )
    return [row[1:] for row in rows]


def is_rising(pairs) -> bool:
    return all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))


def test_longest_increasing_subsequence_matches_brute_force():
    random = Random(0)
    for _ in range(50):
        pairs = list(enumerate(random.choices(range(8), k=8)))
        max_length = max(
            n for n in range(9) if any(map(is_rising, combinations(pairs, n)))
        )
        subsequence = longest_increasing_subsequence(pairs)
        assert is_rising(subsequence) and len(subsequence) == max_length


def test_align_pairs_equal_words_in_order():
    random = Random(0)
    for _ in range(300):
        text, template = (
            random.choices("abcdefgh", k=random.randrange(15)) for _ in range(2)
        )
        pairs = align(text, template)
        assert is_rising(pairs) and all(text[i] == template[j] for i, j in pairs)
        assert (
            len(align(template * 2, template))
            == len(align(template, template))
            == len(template)
        )


def test_align_anchors_on_unique_words_before_matching_gaps():
    assert align("aXaYa", "aXbaYa") == [(0, 0), (1, 1), (2, 3), (3, 4), (4, 5)]
    assert align("aaaX", "Xaaa") == [(3, 0)]


def test_distinguishes_similar_notices_embedded_in_long_text(spark):
    wordings = [notice.wording.upper().replace(" ", "\n * ") for notice in NOTICES]
    texts = [
        f"{generate_text(0, 300)} {wording} {generate_text(1, 50)}"
        for wording in wordings
    ]
    assert resolve_licenses(spark, texts) == [(notice.license, 1) for notice in NOTICES]


def test_edits_reduce_coverage_and_near_misses_do_not_match(spark):
    cases = {
        "Distributed under the terms of the “MIT” license.": ("MIT", 0.8),
        "Released under the MIT License. " * 40: ("MIT", 1),
        "All rights reserved. Released under the MIT License.": ("MIT", 1),
        "Released under the MIT License. Licensed under CC BY-NC 4.0.": (
            "CC-BY-NC-4.0",
            1,
        ),
        "Released under the Acme License.": (None, 0),
        "License MIT the under released.": (None, 0),
        f"Released under {generate_text(0, 40)} the MIT License.": (None, 0),
        "All rights": (None, 0),
        "reserved.": (None, 0),
    }
    assert resolve_licenses(spark, list(cases)) == list(cases.values())


def test_handles_spdx_tags_abbreviations_older_versions_and_negation(spark):
    cases = {
        "// SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0",
        "Licensed under the GPLv3.": "GPL-3.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported"
        " License.": "CC-BY-NC-3.0",
        "This file is not licensed under the MIT License.": None,
        "This work isn't licensed under the MIT License.": None,
        "This work is not licensed under CC BY 4.0. All rights reserved.": "All-Rights-Reserved",
        "Licensed under the Apache License, Version 2.0; you may not use this": "Apache-2.0",
    }
    rows = sorted(scan_licenses(make_corpus(spark, list(cases))).collect())
    assert [row.license for row in rows] == list(cases.values())
    assert [(match.license, match.negated) for match in rows[3].matches] == [
        ("MIT", True)
    ]


def test_window_pruning_does_not_drop_matches(spark):
    random = Random(0)
    template = "a b c a d e f".split()
    texts = [random.choices("abcdefxyz", k=random.randrange(40)) for _ in range(300)]
    best_coverages = [
        max(
            (
                len(align(text[start : start + 14], template)) / 7
                for start in range(len(text))
            ),
            default=0,
        )
        for text in texts
    ]
    notices = [NoticeTemplate("Made-Up", "permissive", " ".join(template))]
    actual = [
        coverage
        for _, coverage in resolve_licenses(
            spark, list(map(" ".join, texts)), notices, 0.7
        )
    ]
    assert any(actual) and actual == pytest.approx(
        [coverage * (coverage >= 0.7) for coverage in best_coverages]
    )


def test_handles_edge_case_rows(spark):
    documents, texts = make_edge_case_corpus(spark)
    actual = values(scan_licenses(documents), "doc_id", "license", "matches")
    assert actual == [(doc_id, None, []) for doc_id in [*texts, 100]]


def test_handles_empty_input(spark):
    assert scan_licenses(make_corpus(spark, [])).isEmpty()
