"""Tests that licenses are detected regardless of formatting and that size-based pruning drops no matches."""

import re
import textwrap
from itertools import pairwise
from random import Random

import pytest

from beatwatch.llm import jobs
from beatwatch.llm.license_scan import scan_licenses
from beatwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_clashing_columns,
    physical_plan,
    random_text,
    uses_python_workers,
    read_stored_rows,
)
from tests.llm.support import with_clashing_columns


def dice(left: str, right: str) -> float:
    a, b = (
        set(pairwise(re.findall(r"[^\W_]+", text.lower()))) for text in (left, right)
    )
    return 2 * len(a & b) / (len(a) + len(b))


def max_dice_score(sentence: str, template: str) -> float:
    """Return the best Dice score over the full sentence and each window that starts a run of template bigrams."""
    words, template_words = (
        re.findall(r"[^\W_]+", text.lower()) for text in (sentence, template)
    )
    template_bigrams = set(pairwise(template_words))
    in_template = [False, *(bigram in template_bigrams for bigram in pairwise(words))]
    starts = [
        i
        for i, (previous, current) in enumerate(pairwise(in_template))
        if current and not previous
    ]
    window_scores = [
        dice(" ".join(words[i : i + len(template_words)]), template) for i in starts
    ]
    return max(
        [
            dice(sentence, template),
            *(
                score
                for score in window_scores
                if len(template_words) > 20 or score == 1
            ),
        ]
    )


def get_longest_template(license_id: str) -> str:
    return max(
        (template.text for template in TEMPLATES if template.license == license_id),
        key=len,
    )


def detect_licenses(table, texts: list) -> list[list[str]]:
    rows = scan_licenses(table(enumerate(texts))).collect()
    return [sorted(match.license for match in row.licenses) for row in sorted(rows)]


def test_distinguishes_similar_templates_embedded_in_longer_text(table):
    random = Random(0)
    texts = [
        f"{random_text(random, 300)}\n\n{template.text}\n\n{random_text(random, 300)}"
        for template in TEMPLATES
    ]
    assert detect_licenses(table, texts) == [
        [template.license] for template in TEMPLATES
    ]


def test_detects_every_template_in_unformatted_text(table):
    random = Random(0)
    unformatted = (
        " ".join(re.findall(r"[^\W_]+", template.text)) for template in TEMPLATES
    )
    texts = [
        f"{random_text(random, 300)} {license_text} {random_text(random, 300)}"
        for license_text in unformatted
    ]
    assert detect_licenses(table, texts) == [
        [template.license] for template in TEMPLATES
    ]


def test_detects_license_across_paragraphs_or_within_sentence(table):
    filler = random_text(Random(0), 400)
    double_spaced = "\n\n".join(
        textwrap.wrap(get_longest_template("MIT").replace("AUTHORS", "MAKERS"), 40)
    )
    texts = [
        f"{filler}\n\n{double_spaced}\n\n{filler}",
        "Like all that we have written so far, this project is released under the MIT License for anyone to use.",
        "Like all that we have written so far, this is distributed under the terms of the contract between us.",
        f"{filler} {get_longest_template('ISC')} " * 200,
    ]
    assert detect_licenses(table, texts) == [["MIT"], ["MIT"], [], ["ISC"]]


def test_ignores_formatting_case_and_spelling_variants(table):
    paragraphs = get_longest_template("BSD-3-Clause").upper().split("\n\n")
    commented = "\n#\n".join(
        textwrap.indent(textwrap.fill(paragraph, 50), "# ") for paragraph in paragraphs
    )
    texts = [
        f"# Copyright 2001 Somebody\n#\n{commented}\n\n{random_text(Random(0), 500)}",
        "Some prose comes first. Released under the MIT licence. And more prose follows it on the same line.",
        "LICENSED   UNDER cc_by_nc 4.0!",
    ]
    assert detect_licenses(table, texts) == [
        ["BSD-3-Clause"],
        ["MIT"],
        ["CC-BY-NC-4.0"],
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_best_dice_score_matches_brute_force(table, min_dice):
    random, texts = Random(1), []
    for template in TEMPLATES[::2]:
        words = re.findall(r"[^\W_]+", template.text)
        sampled_words = [
            word
            for word in words[: random.randint(len(words) // 2, len(words))]
            if random.random() > 0.03
        ]
        texts.append(
            " ".join(sampled_words)
            + " "
            + random_text(random, random.randrange(len(words) // 2 + 1))
        )
    for row in scan_licenses(table(enumerate(texts)), min_dice=min_dice).collect():
        best_score = max(
            max_dice_score(row.text, template.text) for template in TEMPLATES
        )
        assert row.dice == (
            pytest.approx(best_score) if best_score >= min_dice else None
        )


def test_most_restrictive_license_grant_determines_category(table):
    texts = [
        "Released under the MIT License.\nThis work is licensed under the GNU General Public License, version 3.",
        "All rights reserved.\nLicensed under the Apache License, Version 2.0.",
        "(c) 2020 Somebody. All rights reserved.\n" * 500,
    ]
    rows = sorted(scan_licenses(table(enumerate(texts))).collect())
    assert [(row.license, row.category, len(row.licenses)) for row in rows] == [
        ("GPL-3.0", "copyleft", 2),
        ("Apache-2.0", "permissive", 2),
        ("All-Rights-Reserved", "proprietary", 1),
    ]


def test_edge_case_and_unlicensed_texts_have_no_matches(table):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n" * 5000,
        "We talked about the MIT License and about who holds all rights to the song.",
    ]
    docs = with_clashing_columns(
        table([(None, text) for text in texts] * 2), "license", "dice"
    )
    rows = scan_licenses(docs).collect()
    actual = [(row.licenses, row.license, row.dice, row.category) for row in rows]
    assert actual == [([], None, None, None)] * 2 * len(texts)
    assert preserves_clashing_columns(rows)
    assert scan_licenses(table([])).collect() == []


def test_accepts_custom_templates(table):
    docs = table([(1, "Nur für den eigenen Gebrauch."), (2, "All rights reserved.")])
    templates = [
        LicenseTemplate("Private", "restricted", "nur FÜR den eigenen gebrauch"),
        LicenseTemplate("Word", "restricted", "word"),
    ]
    assert [
        row.license for row in sorted(scan_licenses(docs, templates).collect())
    ] == ["Private", None]
    assert [row.license for row in scan_licenses(docs, []).collect()] == [None, None]


def test_job_detects_license_notices_in_sample_corpus(spark, sample_archive):
    notices = {template.text: template.license for template in TEMPLATES}
    expected = {
        doc_id: ",".join(
            sorted({notices[line] for line in text.splitlines() if line in notices})
        )
        for doc_id, text in read_stored_rows(
            sample_archive, "documents", "doc_id", "text"
        )
    }
    result = jobs.document_licenses(spark, sample_archive)
    assert not uses_python_workers(result) and "Exchange" not in physical_plan(result)
    assert {row.doc_id: row.licenses for row in result.collect()} == expected
    assert len(set(expected.values())) > 5
