"""Test license detection and verify that candidate pruning drops no matches."""

import random
import textwrap
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings

from logtally.llm import licenses, queries
from logtally.llm.license_templates import LicenseTemplate, build_default_templates
from tests.comparing import rows
from tests.llm.corpora import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    collect_by_doc_id,
    documents,
    generate_prose,
)

NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


@pytest.fixture(scope="module")
def matcher():
    return licenses.LicenseMatcher(build_default_templates())


def dice_coefficient(text_a, text_b):
    bigrams_a, bigrams_b = (set(pairwise(text.split())) for text in (text_a, text_b))
    return 2 * len(bigrams_a & bigrams_b) / (len(bigrams_a) + len(bigrams_b))


def test_uniquely_identifies_each_template_in_code_comment(matcher):
    for template in build_default_templates():
        comment = textwrap.indent(
            textwrap.fill(template.text.upper(), 40, break_long_words=False), " * "
        )
        findings = matcher.find(
            f"{generate_prose(1, 30)}\n{comment}\n{generate_prose(2, 30)}"
        )
        assert [(finding.license, finding.score) for finding in findings] == [
            (template.license, 1.0)
        ]


def test_detects_reworded_license_with_correct_offsets(matcher):
    original = next(
        template.text
        for template in build_default_templates()
        if template.license == "MIT"
    )
    reworded = original.replace(
        "THE AUTHORS OR COPYRIGHT HOLDERS", "ACME WIDGETS"
    ).replace("merge, ", "")
    text = f"Préface 🙂.\n{reworded}\nAfterword."
    (finding,) = matcher.find(text)
    assert (finding.license, text[finding.start : finding.end]) == ("MIT", reworded)
    assert 0.9 < finding.score < 1


@pytest.mark.parametrize(
    ("before", "notice", "after", "license"),
    [
        (
            "The parser, unlike the fonts, is ",
            "released under the MIT License",
            " and has no warranty.",
            "MIT",
        ),
        (
            "You may have the whole of it ",
            "under the Apache License 2.0,",
            " if you ask.",
            "Apache-2.0",
        ),
        (
            "ﬁne print © 2020 Acme Widgets, ",
            "all rights reserved",
            " | contact",
            "LicenseRef-All-Rights-Reserved",
        ),
        ("/* ", "SPDX-License-Identifier: GPL-2.0-only", " */ int main", "GPL-2.0"),
    ],
)
def test_detects_notice_within_sentence(matcher, before, notice, after, license):
    (finding,) = matcher.find(before + notice + after)
    assert (finding.license, finding.start, finding.end) == (
        license,
        len(before),
        len(before + notice),
    )


@settings(deadline=None)
@given(before=edge_case_text_strategy)
def test_offsets_are_unaffected_by_prefix_normalization(matcher, before):
    (finding,) = matcher.find(f"{before} All rights reserved.")
    assert (finding.start, finding.end) == (len(before) + 1, len(before) + 21)


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Foo License.",
        "This work is licensed under the Acme License.",
        "This work is licensed under the new terms.",
        "SPDX-License-Identifier: Acme-1.0",
    ],
)
def test_unknown_license_is_not_matched(matcher, text):
    assert matcher.find(text) == []


def test_pruned_search_matches_brute_force_best_score():
    rng = random.Random(0)

    def generate_text(max_words):
        return " ".join(rng.choices("abcde", k=rng.randint(2, max_words)))

    templates = [
        LicenseTemplate(f"L{i}", "made up", generate_text(12)) for i in range(25)
    ]
    matcher = licenses.LicenseMatcher(templates, min_dice=0.7)
    match_count = 0
    for _ in range(300):
        words = generate_text(16).split()
        passages = [
            " ".join(words[start:end])
            for start, end in combinations(range(len(words) + 1), 2)
        ]
        best_score = max(
            dice_coefficient(passage, template.text)
            for passage in passages
            for template in templates
        )
        assert [finding.score for finding in matcher.find(" ".join(words))[:1]] == [
            best_score
        ] * (best_score >= 0.7)
        match_count += best_score >= 0.7
    assert 20 < match_count < 290


def test_handles_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS,
        LONG_TEXTS[-1] + "Released under the MIT licence",
        "All rights reserved. " * 2000,
    ]
    scanned_df = licenses.scan_licenses(documents(spark, texts))
    assert list(map(len, collect_by_doc_id(scanned_df, "findings"))) == [0] * (
        len(texts) - 2
    ) + [1, 2000]
    assert rows(licenses.summarize_licenses(scanned_df)) == [
        (None, None, len(texts) - 2),
        ("LicenseRef-All-Rights-Reserved", "restricted", 1),
        ("MIT", "permissive", 1),
    ]


def test_sample_licenses_match_known_notices(spark, sample_dir, sample_texts):
    def normalize(text):
        return " ".join(licenses.normalized_words(text))

    for actual, text in zip(
        collect_by_doc_id(queries.document_licenses(spark, sample_dir), "licenses"),
        sample_texts,
        strict=True,
    ):
        expected = {
            license_id
            for notice, license_id in NOTICES.items()
            if normalize(notice) in normalize(text)
        }
        assert actual == ",".join(sorted(expected))
