"""Tests for document chunking and sequence packing."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketloom.llm import packing, queries
from marketloom.sources.workspace import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_stored_rows,
    reference_token_ids,
)
from tests.support import assert_rows_equal


def count_sequences(rows: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def reference_chunks(doc_id: int, text: str | None, capacity: int) -> list[tuple]:
    ids = np.array([*reference_token_ids(text), 0], "<u4")
    ends = range(len(ids), 0, -capacity)[::-1]
    spans = [(max(end - capacity, 0), end) for end in ends]
    return [(doc_id, n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(spans)]


def test_each_item_is_assigned_to_bin_minimising_sum_of_squares():
    lengths = np.random.default_rng(0).integers(1, 21, 400)
    gaps = {}

    def sum_of_squares(target_bin: int, length: int) -> int:
        gap_counts = Counter(
            gap - length * (bin_id == target_bin) for bin_id, gap in gaps.items()
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    for item, (length, assigned_bin) in enumerate(
        zip(lengths, packing.pack_sum_of_squares(lengths, 20)[0])
    ):
        costs = [
            sum_of_squares(bin_id, length)
            for bin_id, gap in gaps.items()
            if gap >= length
        ]
        assert (
            sum_of_squares(assigned_bin, length) == min(costs)
            if costs
            else assigned_bin == item
        )
        gaps[assigned_bin] = gaps.get(assigned_bin, 20) - length


def test_edge_case_and_long_texts_round_trip_through_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, " a" * 7, " a" * 8, " a" * 15, random_words(0, 20_000)]
    expected = [
        chunk
        for doc_id, text in enumerate(texts)
        for chunk in reference_chunks(doc_id, text, 8)
    ]
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(documents(spark, texts), capacity=8), capacity=8
    )
    rows = packed_df.collect()
    assert_rows_equal([row[:5] for row in rows], expected)
    sequences = {
        row.sequence_id: row for row in packing.build_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(rows, 8)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert sequence.documents[sequence.offsets.index(row.offset)] == row.doc_id


@pytest.mark.usefixtures("as_on_a_cluster")
def test_packing_across_multiple_tasks_is_near_optimal(spark):
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(4.5, 1)) + 1, 512) for _ in range(6000)] + [
        77
    ] * 3000
    chunks_df = create_small_dataframe(
        spark, [(length,) for length in lengths], "length int"
    )
    rows = packing.pack_pieces(chunks_df, capacity=512, pieces_per_task=1500).collect()
    assert len(rows) == len(lengths)
    assert count_sequences(rows, 512) <= 1.02 * sum(lengths) / 512


def test_invalid_lengths_duplicate_rows_and_column_name_collisions(spark):
    rows = [(length, 7, "x") for length in (4, 4, None, 0, 9)]
    packed_df = packing.pack_pieces(
        create_small_dataframe(spark, rows, "length int, row int, offset string"), 8
    )
    expected = [(4, 7, 0), (4, 7, 4), (None, 7, None), (0, 7, None), (9, 7, None)]
    assert_rows_equal(packed_df.drop("sequence_id"), expected)

    docs_df = create_small_dataframe(
        spark, [(None, None, 5)] * 2, "doc_id long, text string, length int"
    )
    assert_rows_equal(
        packing.tokenize_into_pieces(docs_df), [(None, 0, 0, 1, bytes(4))] * 2
    )


def test_empty_input(spark):
    packed_df = packing.pack_pieces(packing.tokenize_into_pieces(documents(spark, [])))
    assert packed_df.isEmpty() and packing.build_sequences(packed_df).isEmpty()


def test_stored_documents_match_reference(spark, market_dir):
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for row in read_stored_rows("documents")
        for chunk in reference_chunks(row["doc_id"], row["text"], 2048)
    ]
    rows = queries.packed_pieces(spark, market_dir).collect()
    assert_rows_equal([row[:5] for row in rows], expected)
    min_sequences = math.ceil(sum(row.length for row in rows) / 2048)
    assert count_sequences(rows, 2048) <= 1.005 * min_sequences
