"""Tests for line-window deduplication, checked against a sequential reference implementation."""

import random
import re

import pytest

from marketloom.llm import queries
from marketloom.llm.columns import ASCII_WHITESPACE
from marketloom.llm.line_dedup import remove_repeated_lines
from marketloom.sources.workspace import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_stored_rows,
    split_words,
)
from tests.support import assert_rows_equal, get_final_plan


def reference_line_dedup(
    texts: list[str | None], window_size: int = 3, passage_words: int | None = None
) -> list[tuple]:
    def is_long_passage(window: tuple) -> bool:
        return (
            passage_words is not None
            and len(split_words(" ".join(window))) > passage_words
        )

    seen, result = set(), []
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        non_blank_indices = [
            i for i, line in enumerate(lines) if line.strip(ASCII_WHITESPACE)
        ]
        removed_indices = set()
        for num_lines in range(1, window_size + 1):
            for start in range(len(non_blank_indices) - num_lines + 1):
                window_indices = non_blank_indices[start : start + num_lines]
                window = tuple(lines[i].strip(ASCII_WHITESPACE) for i in window_indices)
                if window in seen and (
                    num_lines == window_size or is_long_passage(window)
                ):
                    removed_indices.update(
                        range(window_indices[0], window_indices[-1] + 1)
                    )
                seen.add(window)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result.append((doc_id, text and deduplicated_text, len(removed_indices)))
    return result


def test_removes_later_duplicates_and_merges_overlapping_windows(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\n\n c\r\nd\ny\na\nb\nc",
        "a\nb\nc\nd",
        "a\nb\nz",
        "ab\nc\nd",
    ]
    assert_rows_equal(
        remove_repeated_lines(documents(spark, texts)),
        [
            (0, texts[0], [], 4, 0),
            (1, "x\ny", [(1, 5), (7, 9)], 10, 8),
            (2, "", [(0, 3)], 4, 4),
            (3, texts[3], [], 3, 0),
            (4, texts[4], [], 3, 0),
        ],
    )


def test_removes_long_duplicate_passage_with_fewer_lines_than_window(spark):
    long = random_words(1, 51)
    short = random_words(2, 50)
    multiline = f"{random_words(3, 25)}\n\n{random_words(4, 26)}"
    texts = [
        long,
        short,
        multiline,
        f"a\n{long} \nb",
        f"c\n{short}",
        f"{multiline}\nd",
        f"e {long}",
    ]
    result = remove_repeated_lines(documents(spark, texts), passage_words=50)
    expected = [long, short, multiline, "a\nb", texts[4], "d", texts[6]]
    assert_rows_equal(result.select("doc_id", "text"), enumerate(expected))


@pytest.mark.parametrize(
    ("window", "passage_words"), [(1, None), (3, None), (3, 2), (5, 3)]
)
@pytest.mark.usefixtures("as_on_a_cluster")
def test_random_edge_case_and_long_texts_match_reference(spark, window, passage_words):
    rng = random.Random(window)
    lines = [*"abcdefgh", "", " ", "a\r", "a\x0bb", "a\xa0b", " a  b\tc d "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "\n".join(str(i % 15_000) for i in range(20_000))]
    docs = documents(spark, texts).repartition(5)
    result = remove_repeated_lines(docs, window, passage_words=passage_words)
    expected = reference_line_dedup(texts, window, passage_words)
    assert_rows_equal(result.select("doc_id", "text", "n_removed_lines"), expected)


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    rows = [(None, "a\nb\nc"), (1, "a\nb\nc\nd"), (1, "a\nb\nc\nd"), (1, "x\ny\nz")]
    schema = "doc_id long, text string, owner int, spans int, n_lines string"
    result = remove_repeated_lines(
        create_small_dataframe(spark, [(*row, 7, 8, "") for row in rows], schema)
    )
    assert_rows_equal(
        result.select("doc_id", "text", "owner", "spans", "n_lines"),
        [(None, "a\nb\nc", 7, 8, 3), *[(1, "d", 7, 8, 4)] * 2, (1, "x\ny\nz", 7, 8, 3)],
    )
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_uses_skew_join_for_hot_window(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    docs = documents(spark, [f"a\nb\nc\n{i % 9}" for i in range(9000)]).repartition(8)
    plan = get_final_plan(remove_repeated_lines(docs))
    assert "skew=true" in plan and not re.search("Python|Arrow|Broadcast", plan)

    rows = [(1, "a\nb\nc\na\nb\nc", random_words(seed, 3)) for seed in range(9000)]
    duplicate_docs = create_small_dataframe(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(8)
    assert "ShuffledHashJoin(skew=true)" in get_final_plan(
        remove_repeated_lines(duplicate_docs)
    )


def test_stored_documents_match_reference(spark, market_dir):
    result = queries.deduplicated_lines(spark, market_dir)
    expected = reference_line_dedup(
        [row["text"] for row in read_stored_rows("documents")], passage_words=50
    )
    assert_rows_equal(result.select("doc_id", "text", "n_removed_lines"), expected)
