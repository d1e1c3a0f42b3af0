import random
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from ordertide.llm.licenses import (
    LicenseTemplate,
    read_templates,
    scan_licenses,
    load_default_templates,
)
from tests.llm.support import (
    collect_column,
    documents,
    edge_case_documents,
    edge_case_rows,
    prose,
)


def test_every_template_matches_its_own_license(spark):
    templates = load_default_templates()
    scanned = scan_licenses(
        documents(spark, [f"{prose(1)}\n{text}\n{prose(2)}" for _, text in templates]),
        templates,
    )
    actual = [
        [(match["license"], match["dice"]) for match in matches]
        for matches in collect_column(scanned, "matches")
    ]
    assert actual == [[(name, 1)] for name, _ in templates]


def test_matching_tolerates_wrapping_case_spelling_and_small_edits(spark):
    license_text = max(
        (text for name, text in load_default_templates() if name == "BSD-3-Clause"),
        key=len,
    )
    # The copyright holder is fictional.
    header = textwrap.indent(
        textwrap.fill(license_text.replace("the copyright holder", "Example Ltd"), 60),
        " * ",
    )
    text = f"{header}\n{prose(3, 3000)} 😀 RELEASED under the MIT licence. {prose(4)}"
    [row] = scan_licenses(documents(spark, [text]), load_default_templates()).collect()
    assert row.license == "BSD-3-Clause" and 0.95 < row.dice < 1
    assert [match.license for match in row.matches] == ["BSD-3-Clause", "MIT"]
    assert (
        text[row.matches[1].start : row.matches[1].end]
        == "RELEASED under the MIT licence"
    )


def test_detects_spdx_tags_and_titles_of_long_licenses(spark):
    expected_by_header = {
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "# SPDX-License-Identifier: MIT": "MIT",
        "Every file needs an SPDX-License-Identifier line.": None,
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007": "LGPL-3.0",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal": "CC0-1.0",
        "They compared the GNU General Public License with the Apache License, Version 2.0.": None,
    }
    docs = documents(spark, [f"{header}\n{prose(1)}" for header in expected_by_header])
    assert collect_column(
        scan_licenses(docs, load_default_templates()), "license"
    ) == list(expected_by_header.values())


def test_full_text_templates_from_directory_take_precedence_over_embedded_notices(
    spark, tmp_path
):
    license_text = f"{prose(5, 300)} Released under the MIT License. {prose(6, 300)}"
    (tmp_path / "Made-Up-1.0.txt").write_text(license_text)
    (tmp_path / "notes.md").write_text(prose(7))
    templates = load_default_templates() + read_templates(str(tmp_path))
    matches_per_doc = collect_column(
        scan_licenses(documents(spark, [license_text[200:], prose(7)]), templates),
        "matches",
    )
    assert [[match["license"] for match in matches] for matches in matches_per_doc] == [
        ["Made-Up-1.0"],
        [],
    ]


def test_ignores_incidental_license_mentions(spark):
    texts = [
        "We discussed the MIT license.",
        "He is licensed under the law.",
        "All rights matter.",
        "rights reserved",
    ]
    assert (
        collect_column(
            scan_licenses(documents(spark, texts), load_default_templates()), "license"
        )
        == [None] * 4
    )


def test_detects_long_versioned_license_name_without_notice_prefix(spark):
    docs = documents(
        spark, ["They read the GNU General Public License, version 3, aloud."]
    )
    [row] = scan_licenses(docs, load_default_templates()).collect()
    assert (row.license, row.dice) == ("GPL-3.0", pytest.approx(12 / 14))


def test_length_pruning_agrees_with_brute_force_search(spark):
    def compute_dice(words, template):
        passage_bigrams = Counter(pairwise(words))
        template_bigrams = Counter(pairwise(template.text.split()))
        return (
            2
            * (passage_bigrams & template_bigrams).total()
            / (passage_bigrams.total() + template_bigrams.total())
        )

    rng = random.Random(0)
    templates = {
        str(size): LicenseTemplate(str(size), " ".join(rng.choices("abcd", k=size)))
        for size in (6, 9, 16)
    }
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(35))) for _ in range(200)]
    matches_per_doc = collect_column(
        scan_licenses(documents(spark, texts), list(templates.values()), threshold=0.7),
        "matches",
    )
    assert 20 < sum(map(bool, matches_per_doc)) < 180
    for text, matches in zip(texts, matches_per_doc):
        words = text.split()
        passages = [
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        ]
        assert bool(matches) == any(
            compute_dice(passage, template) >= 0.7
            for passage in passages
            for template in templates.values()
        )
        for match in matches:
            passage = text[match["start"] : match["end"]].split()
            assert match["dice"] == pytest.approx(
                compute_dice(passage, templates[match["license"]])
            )


def test_edge_case_rows_and_templates_produce_no_matches(spark):
    docs = edge_case_documents(spark)
    for templates in (
        load_default_templates(),
        [],
        [LicenseTemplate("empty", ""), LicenseTemplate("one word", "An")],
    ):
        rows = (
            scan_licenses(docs, templates)
            .select("license", "dice", "matches", "start")
            .collect()
        )
        assert list(map(tuple, rows)) == [(None, None, [], "mine")] * len(
            edge_case_rows()
        )
    assert scan_licenses(docs.limit(0), load_default_templates()).collect() == []
