"""Tests for license detection. The text surrounding the notices is synthetic."""

import random

import pytest

from marketloom.llm import licenses, queries
from marketloom.llm.license_notices import LICENSE_NOTICES
from marketloom.sources.workspace import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words, read_stored_rows
from tests.support import assert_rows_equal


def run_license_scan(spark, texts, **options) -> list:
    return (
        licenses.scan_licenses(documents(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_detects_correct_license_for_every_notice_at_any_offset(spark):
    cases = [
        (name, f"{random_words(1, offset)} {notice} {random_words(2, 9)}")
        for name, notices in LICENSE_NOTICES.items()
        for notice in notices
        for offset in (0, 1, 2, 3, 29, 127)
    ]
    rows = run_license_scan(spark, [text for _, text in cases])
    assert [row.licenses for row in rows] == [[name] for name, _ in cases]


def test_spans_are_code_point_offsets_into_original_text(spark):
    text = f"İß 📦 “ALL rights\n\treserved”. {random_words(0, 100_000)}, see the\u00a0MIT-License"
    [row] = run_license_scan(spark, [text])
    actual = [
        (text[match.start : match.end], match.containment) for match in row.matches
    ]
    assert actual == [("ALL rights\n\treserved", 1.0), ("the\u00a0MIT-License", 1.0)]


def test_lsh_matches_exact_containment(spark):
    rng = random.Random(0)
    templates = {
        f"L{size}": random_words(size, size).split() for size in range(12, 200, 5)
    }

    def get_shingles(words: list[str]) -> set:
        return {tuple(words[i : i + 3]) for i in range(len(words) - 2)}

    texts, expected = [], []
    for doc_id, (name, words) in enumerate(list(templates.items()) * 8):
        perturbed = [word if rng.random() > 0.07 else "xx" for word in words]
        containment = len(get_shingles(perturbed) & get_shingles(words)) / len(
            get_shingles(words)
        )
        texts.append(
            " ".join(
                [
                    random_words(1000 + doc_id, doc_id),
                    *perturbed,
                    random_words(2000 + doc_id, 40),
                ]
            )
        )
        expected.append([(name, containment)] if containment >= 0.8 else [])
    rows = run_license_scan(
        spark,
        texts,
        notices={name: [" ".join(words)] for name, words in templates.items()},
    )
    assert [
        [(m.license, m.containment) for m in row.matches] for row in rows
    ] == expected
    assert 0.2 < expected.count([]) / len(expected) < 0.8


def test_band_counts_bound_false_negative_rate_for_least_similar_window():
    for index in licenses.build_indexes(LICENSE_NOTICES, 0.8, 1e-6):
        for template in index.templates:
            union_size = 2 * index.stride + len(template.shingles) - template.needed
            assert (
                1 - (template.needed / union_size) ** licenses.ROWS_PER_BAND
            ) ** index.bands <= 1e-6
    with pytest.raises(ValueError, match="fewer than 3 words"):
        licenses.build_indexes({"short": ["two words"]}, 0.8, 1e-6)


def test_handles_edge_case_texts_duplicate_rows_column_collisions_and_empty_input(
    spark,
):
    texts = [
        *EDGE_CASE_TEXTS,
        "rights reserved",
        "all the rights were reserved at MIT under license",
    ]
    assert all(
        row.matches == row.licenses == [] for row in run_license_scan(spark, texts)
    )
    docs = create_small_dataframe(
        spark, [(None, "CC0 1.0", 1)] * 2, "doc_id long, text string, licenses int"
    )
    assert_rows_equal(
        licenses.scan_licenses(docs).drop("matches"),
        [(None, "CC0 1.0", ["CC0-1.0"])] * 2,
    )
    assert run_license_scan(spark, []) == []


def test_detects_licenses_in_stored_documents(spark, market_dir):
    phrase_by_license = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "the MIT License",
    }
    expected = [
        (
            row["doc_id"],
            [
                name
                for name, phrase in phrase_by_license.items()
                if phrase in row["text"]
            ],
        )
        for row in read_stored_rows("documents")
    ]
    assert_rows_equal(
        queries.license_matches(spark, market_dir).select("doc_id", "licenses"),
        expected,
    )
