"""Tests for incremental token counts against fully re-tokenizing each edited text."""

import random

from pyspark.sql.functions import lit

from marketloom.llm.token_counts import count_tokens
from marketloom.sources.workspace import materialize, create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    random_chars,
    reference_token_ids,
)
from tests.support import assert_rows_equal

EDITS_SCHEMA = "array<struct<start long, end long, replacement string>>"


def test_counts_without_edits(spark):
    result = count_tokens(documents(spark, EDGE_CASE_TEXTS)).select(
        "doc_id", "text", "n_tokens"
    )
    assert_rows_equal(
        result,
        [(i, t, len(reference_token_ids(t))) for i, t in enumerate(EDGE_CASE_TEXTS)],
    )


def test_random_edits_resume_from_materialized_token_tree(spark):
    rng = random.Random(0)

    def apply_random_edits(text: str) -> tuple[list, str]:
        edits = []
        for _ in range(rng.randint(0, 8)):
            start = rng.randint(0, len(text))
            end = min(start + rng.choice([0, 1, 2, 5, 50]), len(text))
            replacement = random_chars(
                rng.randrange(10**6), rng.choice([0, 1, 1, 3, 60])
            )
            edits.append((start, end, replacement))
            text = text[:start] + replacement + text[end:]
        return edits, text

    rows, expected = [], []
    for doc_id in range(2000):
        original = random_chars(doc_id, doc_id % 70)
        first_edits, intermediate = apply_random_edits(original)
        second_edits, final = apply_random_edits(intermediate)
        rows.append((doc_id, original, first_edits, second_edits))
        expected.append(
            (
                doc_id,
                final,
                len(reference_token_ids(intermediate)),
                len(reference_token_ids(final)),
            )
        )

    docs_df = create_small_dataframe(
        spark,
        rows,
        f"doc_id long, text string, first {EDITS_SCHEMA}, second {EDITS_SCHEMA}",
    )
    materialized_df = materialize(count_tokens(docs_df, edits="first"))
    result = count_tokens(materialized_df, edits="second", tree="token_tree")
    assert_rows_equal(
        result.select("doc_id", "text", "n_tokens_before", "n_tokens"), expected
    )


def test_edit_in_long_text_retokenizes_only_nearby_characters(spark):
    text = random_words(0, 60_000)
    docs_df = create_small_dataframe(
        spark,
        [(text, [(150_000, 150_003, "new")])],
        f"text string, edits {EDITS_SCHEMA}",
    )
    row = count_tokens(count_tokens(docs_df), edits="edits", tree="token_tree").first()
    assert row.n_tokens == len(
        reference_token_ids(text[:150_000] + "new" + text[150_003:])
    )
    assert row.n_encoded_chars < 30


def test_edge_case_edits(spark):
    cases = [
        (None, None, None),
        (None, [(5, 9, "from nothing")], "from nothing"),
        ("abc def", [None, (None, 2, "x")], "abc def"),
        ("abc def", [(-4, 99, None)], ""),
        ("abc def", [(3, None, "!"), (99, 0, "?")], "abc! def?"),
        ("abc def", [(0, 7, ""), (0, 0, "a b c d e f g")], "a b c d e f g"),
    ]
    result = count_tokens(
        create_small_dataframe(
            spark, cases, f"text string, e {EDITS_SCHEMA}, due string"
        ),
        "e",
    )
    expected = [
        (edited_text, edited_text, len(reference_token_ids(edited_text)))
        for *_, edited_text in cases
    ]
    assert_rows_equal(result.select("due", "text", "n_tokens"), expected)


def test_stale_token_tree_is_rebuilt(spark):
    stale_df = count_tokens(documents(spark, ["one two"])).withColumn(
        "text", lit("one two three")
    )
    assert count_tokens(stale_df, tree="token_tree").first().n_tokens == 3


def test_duplicate_rows_column_name_collisions_and_empty_input(spark):
    schema = "doc_id long, text string, n_tokens string, token_tree string, edits int"
    docs_df = create_small_dataframe(
        spark, [(None, "one two", "x", "y", 5)] * 2, schema
    )
    assert_rows_equal(
        count_tokens(docs_df).select("doc_id", "n_tokens", "edits"), [(None, 2, 5)] * 2
    )
    assert count_tokens(documents(spark, [])).collect() == []
