"""Tests for license scanning on synthetic documents with real license text inserted."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from duetrail.llm import licenses
from duetrail.llm.alignment import EDIT_PENALTY, MATCH_SCORE, align_templates
from duetrail.llm.license_templates import SPELLING_VARIANTS, TEMPLATES, LicenseTemplate
from duetrail.llm.licenses import TemplateIndex, scan_licenses, winnow
from tests.llm.corpus import (
    replace_random_words,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_rows

INDEX = TemplateIndex(TEMPLATES, min_coverage=0.6, band=16)
WORD_PATTERN = r"non-commercial|[^\W_]+"


def render_template(template: LicenseTemplate) -> str:
    return " ".join(template.text.replace("[", "").replace("]", "").split())


def find_matches(text: str) -> list[tuple]:
    (matches,) = INDEX.scan([text])
    return [
        (name, coverage, text[start:end]) for name, _, coverage, start, end in matches
    ]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda t: f"{t.license}-{t.form}")
def test_each_template_matches_only_its_own_license(template):
    text = f"😀 {generate_text(1, 80)} xx\n{render_template(template)}\nyy {generate_text(2, 80)}"
    expected_span = re.sub(r"^\W+|\W+$", "", render_template(template))
    assert find_matches(text) == [(template.license, 1.0, expected_span)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Creative Commons Attribution-NoDerivs 3.0 Unported", ["CC-BY-ND-3.0"]),
        (
            "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported",
            ["CC-BY-NC-ND-3.0"],
        ),
        (
            "a Creative Commons Attribution-Non-Commercial 4.0 International",
            ["CC-BY-NC-4.0"],
        ),
        (
            "Creative Commons Attribution-No Derivative Works 2.5 Licence",
            ["CC-BY-ND-2.5"],
        ),
        (
            "Creative Commons Attribution-Share Alike 3.0 United States",
            ["CC-BY-SA-3.0"],
        ),
        (
            "licensed under a Creative Commons Attribution-Unheard-Of 4.0 International License",
            [],
        ),
        (
            "see https://creativecommons.org/licenses/by-nc-sa/2.0/deed.es",
            ["CC-BY-NC-SA-2.0"],
        ),
        (
            "It is licensed under the GNU Lesser General Public License, version 2.",
            ["LGPL-2.0"],
        ),
        ("GNU Lesser General Public Licence, v. 2.1", ["LGPL-2.1"]),
        ("terms of the GNU General Public License version 2 as published", ["GPL-2.0"]),
        ("GNU Affero General Public License v3.0 or later", ["AGPL-3.0"]),
        ("// SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: (MIT AND GPL-3.0-or-later)", ["MIT", "GPL-3.0"]),
    ],
)
def test_notice_variants_without_an_exact_template(text, expected):
    assert [name for name, _, _ in find_matches(text)] == expected


def test_full_text_match_tolerates_edits_but_not_a_different_title():
    texts = {
        tmpl.license: render_template(tmpl) for tmpl in TEMPLATES if tmpl.form == "text"
    }
    words = texts["GPL-3.0"].split()
    paginated = " ".join(
        f"{' '.join(words[n : n + 90])} page {n} of" for n in range(0, len(words), 90)
    )
    ((name, coverage, span),) = find_matches(paginated)
    assert name == "GPL-3.0" and coverage > 0.99 and len(span) > 0.99 * len(paginated)
    affero = texts["GPL-3.0"].replace("GNU G", "GNU Affero G")
    assert {name for name, _, _ in find_matches(affero)} == {"AGPL-3.0"}
    assert [
        match[0]
        for match in find_matches(replace_random_words(texts["CC0-1.0"], 0, 150) * 2)
    ] == ["CC0-1.0"] * 2


def reference_alignment(template: list, words: list) -> tuple:
    """Return (score, matched word count, start, end) of the best unbanded local alignment."""
    best = empty_cell = (0, 0, 0)
    row = [empty_cell] * (len(words) + 1)
    for template_word in template:
        prev_row, row = row, [empty_cell]
        for pos, word in enumerate(words):
            score, *rest = max(prev_row[pos], prev_row[pos + 1], row[pos])
            row.append(
                (score - EDIT_PENALTY, *rest) if score > EDIT_PENALTY else empty_cell
            )
            if word == template_word:
                score, n_words, start = (
                    prev_row[pos] if prev_row[pos][0] else (0, 0, pos)
                )
                match_cell = (score + MATCH_SCORE, n_words + 1, start)
                row[-1], best = max(row[-1], match_cell), max(
                    best, (*match_cell, pos + 1)
                )
    return best


def brute_force(text: str, templates: list[LicenseTemplate]) -> list[tuple]:
    """Find the best match, if any, by aligning every template against the entire text."""

    def tokenize(raw_text: str) -> list[str]:
        return [
            SPELLING_VARIANTS.get(word, word)
            for word in re.findall(WORD_PATTERN, raw_text.lower())
        ]

    def get_trigrams(tokens: list[str]) -> set:
        return set(zip(tokens, tokens[1:], tokens[2:]))

    words = tokenize(text)
    spans = list(re.finditer(WORD_PATTERN, text))
    candidates = []
    for template_idx, template in enumerate(templates):
        template_words = tokenize(template.text)
        score, n_words, *span = reference_alignment(template_words, words)
        phrase_matches = re.finditer(r"\[.*?]", template.text)
        required_phrases = {
            len(tokenize(template.text[: m.start()])): tokenize(m[0])
            for m in phrase_matches
        }
        has_phrases = (
            any(
                words[pos : pos + len(phrase)] == phrase
                for pos in range(*span)[: offset + 17]
            )
            for offset, phrase in required_phrases.items()
        )
        if (
            get_trigrams(template_words) & get_trigrams(words)
            and n_words / len(template_words) >= 0.6
            and all(has_phrases)
        ):
            rank_key = (
                score,
                sum(map(len, required_phrases.values())),
                n_words / len(template_words),
                -template_idx,
            )
            matched_text = text[spans[span[0]].start() : spans[span[1] - 1].end()]
            candidates.append((rank_key, (template.license, rank_key[2], matched_text)))
    return [max(candidates)[1]] if candidates else []


def test_scan_matches_brute_force():
    templates = [tmpl for tmpl in TEMPLATES if len(tmpl.text.split()) < 200]
    rng, texts = random.Random(0), []
    for n, template in enumerate([*templates[:24], *rng.sample(templates, 30)]):
        text = render_template(template)
        edited = replace_random_words(text, n, rng.randint(0, len(text.split()) // 4))
        texts.append(
            f"{generate_text(n, 5)} xx {edited.replace(' any ', ' each and any ')} yy"
        )
    index = TemplateIndex(templates, min_coverage=0.6, band=16)
    scanned = zip(texts, index.scan(texts))
    actual = [
        [(m[0], m[2], text[m[3] : m[4]]) for m in matches] for text, matches in scanned
    ]
    assert actual == [brute_force(text, templates) for text in texts]
    assert 30 < sum(map(len, actual)) < len(texts)


def test_coverage_is_the_fraction_of_template_words_matched():
    mit = render_template(TEMPLATES[0])
    edited = replace_random_words(mit, 1, 17).replace(
        " SHALL ", " SHALL ever, at any time, "
    )
    ((name, coverage, _),) = find_matches(edited)
    assert name == "MIT" and coverage == pytest.approx(0.9, abs=0.02)
    assert find_matches(mit[: len(mit) // 3]) == []


def test_notice_matches_only_with_its_required_phrases():
    assert find_matches("Released under the Acme License. Some rights reserved.") == []
    assert find_matches("Licensed under the Apache License, Version 1.1") == []
    assert find_matches("Used under the MIT\nlicense") == [
        ("MIT", 0.8, "under the MIT\nlicense")
    ]


def test_ties_break_by_required_words_then_coverage_then_template_order():
    def get_best_license(*template_texts):
        templates = [
            LicenseTemplate(str(n), "notice", text)
            for n, text in enumerate(template_texts)
        ]
        ((match,),) = TemplateIndex(templates, min_coverage=0.6, band=16).scan(
            ["free for all use"]
        )
        return match[0]

    assert get_best_license("free for all use", "free for [all] use here") == "1"
    assert get_best_license("free for all use here", "free for all use") == "1"
    assert get_best_license("free for all use", "Free for all use.") == "0"


def test_every_occurrence_is_reported_in_order():
    text = "All rights reserved. " * 3 + "Licensed under CC BY-NC 4.0."
    names = [name for name, _, _ in find_matches(text)]
    assert names == ["LicenseRef-All-Rights-Reserved"] * 3 + ["CC-BY-NC-4.0"]


def test_matches_do_not_cross_document_boundaries():
    assert list(INDEX.scan(["All rights", "reserved"])) == [[], []]


@given(st.lists(st.integers(0, 50), min_size=1, max_size=120))
def test_winnowing_selects_a_fingerprint_in_every_window(ngram_hashes):
    positions = [-1, *winnow(np.array(ngram_hashes)), len(ngram_hashes)]
    assert max(np.diff(positions)) <= licenses.WINNOW_WINDOW


@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=10)] * 2)
def test_wide_band_matches_unbanded_alignment(template, words):
    score, n_words, *span = reference_alignment(template, words)
    window = np.pad(words, (10, 10 + len(template)), constant_values=-1)
    actual = np.ravel(
        align_templates(np.array(template)[:, None], window[:, None])
    ).tolist()
    assert actual[:2] == [score, n_words] and (
        not score or actual[2:] == [pos + 10 for pos in span]
    )


def test_edge_case_rows_are_preserved_and_fully_scanned(spark):
    long_row = (
        9,
        generate_text("late", 50_000) + " xx Released under the MIT License.",
    )
    rows = collect_rows(
        scan_licenses(documents(spark, [*edge_case_rows(), long_row, long_row]))
    )
    assert len(rows) == len(edge_case_rows()) + 2
    assert [row["licenses"] for row in rows if row["matches"] != []] == [
        ["MIT"],
        ["MIT"],
    ]


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
