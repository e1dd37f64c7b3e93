"""Tests for license scanning, compared with a brute-force sliding-window search. All documents are synthetic."""

import random

import pyarrow as pa
import pytest

from farehouse.errors import InvalidInputError
from farehouse.llm.license_notices import HEADERS, NOTICES, Template
from farehouse.llm.licenses import TemplateIndex, scan_licenses
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    normalized_words,
    random_text,
    word_ngrams,
    with_conflicting_columns,
)


def best_containment(text, template):
    template_shingles, text_shingles = word_ngrams(
        normalized_words(template), 3
    ), word_ngrams(normalized_words(text), 3)
    window, template_shingles = int(1.25 * len(template_shingles)), set(
        template_shingles
    )
    starts = [
        start
        for start, shingle in enumerate(text_shingles)
        if shingle in template_shingles
    ]
    return max(
        (
            len(template_shingles.intersection(text_shingles[start : start + window]))
            / len(template_shingles)
            for start in starts
        ),
        default=0,
    )


def test_edited_templates_match_iff_containment_meets_threshold():
    rng = random.Random(1)
    templates = [
        Template(f"size-{size}", random_text(size, size))
        for size in [*range(3, 24), 40, 70, 130, 400]
    ]
    texts = []
    for seed in range(600):
        words = rng.choice(templates).text.split()
        for _ in range(rng.randrange(2 + len(words) // 7)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = ["x"] * rng.randrange(3)
        texts.append(
            " ".join(
                [
                    random_text(1000 + seed, rng.randrange(90)),
                    *words,
                    random_text(2000 + seed, rng.randrange(90)),
                ]
            )
        )
    results = TemplateIndex(templates, 0.8, 0.9999).scan(pa.array(texts)).to_pylist()
    for text, matches in zip(texts, results):
        scores = {
            template.license: best_containment(text, template.text)
            for template in templates
        }
        expected = {license: score for license, score in scores.items() if score >= 0.8}
        assert {match["license"]: match["containment"] for match in matches} == expected
    assert (
        sum(match["containment"] < 0.9 for matches in results for match in matches) > 30
    )


def test_each_notice_matches_only_its_own_license(spark):
    rows = [
        (doc_id, f"{random_text(doc_id, 30)}\n{notice.text.upper()}\nend")
        for doc_id, notice in enumerate(NOTICES)
    ]
    for row in scan_licenses(make_documents_df(spark, rows)).collect():
        notice = NOTICES[row.doc_id]
        assert row.licenses == [notice.license]
        assert row.license_matches == [
            (30, len(normalized_words(notice.text)), notice.license, 1.0)
        ]


def test_matches_notices_at_both_ends_of_long_text_but_not_across_documents(spark):
    long_text = f"Released under the MIT License. {random_text(1, 500_000)} {HEADERS['MPL-2.0']}"
    rows = [
        (1, long_text),
        (2, "Keep all rights"),
        (3, "reserved seats"),
        (4, "All rights reserved. " * 5000),
    ]
    results = (
        scan_licenses(make_documents_df(spark, rows + EDGE_CASE_DOCS, 1))
        .select("doc_id", "licenses")
        .collect()
    )
    assert len(results) == len(rows + EDGE_CASE_DOCS)
    assert dict(row for row in results if row.licenses) == {
        1: ["MIT", "MPL-2.0"],
        4: ["LicenseRef-All-Rights-Reserved"],
    }


def test_handles_conflicting_columns_empty_input_and_empty_or_invalid_templates(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCS[:8]), "LICENSES", "license_matches"
    )
    assert_conflicting_columns_preserved(scan_licenses(docs_df, templates=[]))
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(InvalidInputError):
        scan_licenses(docs_df, [Template("MIT", "MIT License")])
