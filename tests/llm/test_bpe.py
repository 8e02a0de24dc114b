"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from hashlib import sha256

import pyarrow as pa
import pytest

from marketloom.llm import bpe, queries
from marketloom.llm.segments import tokenizer_encoder
from marketloom.sources.workspace import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    rank_encoding,
    random_chars,
    read_stored_rows,
    vocabulary_path,
    reference_token_ids,
)
from tests.support import assert_rows_equal


def test_merge_prefers_lowest_rank_then_leftmost_pair():
    ranks = {b"a": 0, b"b": 1, b"ba": 2, b"aa": 3, b"aab": 4}
    assert bpe.merge(b"aaa", ranks) == [3, 0]
    assert bpe.merge(b"aaba", ranks) == [3, 2]
    assert bpe.merge(b"aabb", ranks) == [4, 1]


def test_segmentation_preserves_token_ids():
    texts = [*EDGE_CASE_TEXTS, *[random_chars(seed, seed % 30) for seed in range(5000)]]
    encoder = tokenizer_encoder(
        vocabulary_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
    actual = pa.ListArray.from_arrays(encoded.text_id_bounds, encoded.ids).to_pylist()
    assert actual == [reference_token_ids(text) for text in texts]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokenizer_encoder(
            vocabulary_path("word_bpe_49k.json").read_text(encoding="utf-8")
        )


@pytest.mark.parametrize(
    "ranks", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    texts = [
        *EDGE_CASE_TEXTS,
        *[random_chars(seed, seed % 50) for seed in range(1500)],
        "a" * 20_001,
    ]
    texts.append(
        "".join(
            f"a{chr(code_point)}1 {chr(code_point)} ." for code_point in range(0x3100)
        )
    )
    path = str(vocabulary_path(ranks))
    result = bpe.decode(bpe.encode(documents(spark, texts), path), path)
    expected = [
        (
            doc_id,
            text,
            rank_encoding(ranks).encode_ordinary(text or ""),
            (text or "").encode(),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(map(tuple, result.collect())) == expected


def test_very_long_pre_token_round_trips(spark):
    result = bpe.decode(bpe.encode(documents(spark, ["therein" * 40_000])))
    assert (
        result.filter("CAST(decoded AS string) = text AND size(ids) < 100000").count()
        == 1
    )


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[64, 65], [], None, [64, None], [-1], [50_256], [158]]
    result = bpe.decode(
        create_small_dataframe(
            spark, list(enumerate(id_lists)), "n int, ids array<int>"
        )
    )
    expected = [b"ab", b"", None, None, None, None, b"\xe2"]
    assert [row.decoded for row in result.orderBy("n").collect()] == expected


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    schema = "doc_id long, text string, ids string, decoded int"
    docs = create_small_dataframe(spark, [(None, "a", "x", 1)] * 2, schema)
    assert_rows_equal(bpe.decode(bpe.encode(docs)), [(None, "a", [64], b"a")] * 2)
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_stored_documents_match_tiktoken(spark, market_dir):
    def build_expected_row(row: dict) -> tuple:
        ids = rank_encoding().encode_ordinary(row["text"])
        hash_inputs = [" ".join(map(str, ids)), row["text"]]
        return (
            row["doc_id"],
            len(ids),
            *[sha256(value.encode()).hexdigest() for value in hash_inputs],
        )

    expected = map(build_expected_row, read_stored_rows("documents"))
    assert_rows_equal(queries.token_round_trip(spark, market_dir), expected)
