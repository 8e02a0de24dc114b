"""Tests for quality metrics and policies. The low-quality and abusive texts are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketloom.llm import quality, queries
from marketloom.sources.workspace import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_definition,
    documents,
    random_words,
    read_stored_rows,
    split_words,
)
from tests.support import assert_rows_equal, get_final_plan

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
CLEAN_TEXT = random_words(0, 60)
FAILING_TEXTS = {
    "too_short": "just a few words",
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT[:80]}",
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": f"menu\n{CLEAN_TEXT}\nmenu\nmenu",
    "odd_word_length": " ".join(word * 8 for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(str(1000 + i) for i in range(50)),
    "shouting": CLEAN_TEXT.upper(),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "insults": f"Idiots, {CLEAN_TEXT} you moron.",
}


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        random_words(1, 150_000) + " " + random_words(1, 9),
        "x " * 30_000,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "é\n", "a\r\n", " "], k=n)) for n in range(150)
    ]
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        quality.compute_quality_metrics(documents(spark, texts)).select(
            "doc_id", *BASE_METRIC_COLUMNS
        ),
        expected,
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    texts = [
        *FAILING_TEXTS.values(),
        CLEAN_TEXT,
        f"{CLEAN_TEXT} trashed the dumbbell and took out the trash",
    ]
    result = quality.compute_quality_metrics(documents(spark, texts)).select(
        "doc_id", "failure_bits"
    )
    assert list(FAILING_TEXTS) == list(quality.QUALITY_RULES)
    assert_rows_equal(result, enumerate([*map(quality.rule_bit, FAILING_TEXTS), 0, 0]))


def test_policies_and_ablations_require_only_precomputed_metrics(spark):
    bitmasks = [0, 1, 1, 2, 3, 4, 256]
    metrics_df = create_small_dataframe(
        spark, [(mask, 10) for mask in bitmasks], "failure_bits long, n_words long"
    )
    policies = [quality.BASE_POLICY, quality.JUNK_POLICY, quality.CURRENT_POLICY]
    assert [
        quality.apply_policy(metrics_df, p).filter("kept").count() for p in policies
    ] == [3, 2, 1]
    assert_rows_equal(
        quality.compute_rule_ablations(metrics_df, policies).filter(
            "policy_version = 1 OR rule = 'insults'"
        ),
        [
            (1, "too_short", 3, 2, 20, 5, 2),
            (1, "repeated_phrases", 2, 1, 10, 4, 1),
            (3, "insults", 1, 1, 10, 2, 0),
        ],
    )
    with pytest.raises(ValueError, match="Unknown quality rule"):
        quality.apply_policy(metrics_df, quality.QualityPolicy(4, ("typo",)))


def test_duplicate_rows_column_name_collisions_and_empty_input(spark):
    schema = "doc_id long, text string, n_words string, record string, `a.b` int"
    docs_df = create_small_dataframe(
        spark, [(None, None, "old", "mine", 1)] * 2, schema
    )
    result = quality.apply_policy(quality.compute_quality_metrics(docs_df))
    selected_df = result.select(
        "doc_id", "n_words", "record", "`a.b`", "failure_bits", "kept"
    )
    assert_rows_equal(selected_df, [(None, 0, "mine", 1, 1, False)] * 2)
    empty_df = quality.compute_quality_metrics(documents(spark, []))
    assert (
        empty_df.isEmpty()
        and quality.compute_rule_ablations(empty_df).agg(F.sum("failed")).first()[0]
        == 0
    )


def test_filter_computes_metrics_once_without_python_udfs_or_shuffles(
    spark, market_dir
):
    docs_df = queries.read_table(spark, market_dir, "documents")
    plan = get_final_plan(
        quality.apply_policy(quality.compute_quality_metrics(docs_df))
        .filter("kept")
        .select("doc_id")
    )
    assert plan.count("IsAlphabetic") == 1 and not re.search(
        "Python|Arrow|Exchange", plan
    )


def test_stored_documents_match_reference_and_labels(spark, market_dir):
    result = queries.quality_verdicts(spark, market_dir)
    assert_matches_definition(result, "quality_measurements", market_dir)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labels = read_stored_rows("labels")
    clean_rows = [
        rows_by_id[label["doc_id"]]
        for label in labels
        if label["quality"] and not label["toxic"]
    ]
    low_quality_rows = [
        rows_by_id[label["doc_id"]] for label in labels if not label["quality"]
    ]
    assert sum(row.kept or row.base_failed for row in clean_rows) >= 0.99 * len(
        clean_rows
    )
    assert sum(row.kept for row in low_quality_rows) <= 0.02 * len(low_quality_rows)
