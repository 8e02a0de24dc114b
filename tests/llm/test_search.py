"""Tests for exact top-k search against brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from marketloom.llm import queries, search
from marketloom.sources.workspace import create_small_dataframe
from tests.llm.support import assert_matches_definition
from tests.support import assert_rows_equal


def test_lower_bounds_hold_and_tighten_from_coarse_to_fine():
    a, b = np.random.default_rng(0).normal(size=(2, 500, 37))
    bounds = [
        ((search.segment_statistics(a, n) - search.segment_statistics(b, n)) ** 2).sum(
            axis=1
        )
        for n in (16, 4, 2)
    ]
    assert (np.diff([*bounds, ((a - b) ** 2).sum(axis=1)], axis=0) > -1e-9).all()


def test_prunes_most_smooth_vector_pairs_before_exact_scoring():
    scored_counts = []

    class CountingTileSearch(search.TileSearch):
        def survivors(self, *args):
            pairs = super().survivors(*args)
            scored_counts.append(len(pairs[0]))
            return pairs

    vectors = np.random.default_rng(0).normal(size=(4000, 64)).cumsum(axis=1)
    corpus = pa.table({"id": np.arange(4000), "vector": list(vectors)})
    CountingTileSearch(5, search.EUCLIDEAN, True, (16, 4, 2)).best(corpus[:50], corpus)
    assert sum(scored_counts) < 0.05 * 50 * 4000


def test_bounds_alone_prune_most_smooth_vector_pairs():
    candidate_counts = []

    class CountingTileSearch(search.TileSearch):
        def within_bounds(self, *args):
            query, row, candidate_mask = super().within_bounds(*args)
            candidate_counts.append(candidate_mask.sum())
            return query, row, candidate_mask

    vectors = np.random.default_rng(0).normal(size=(4000, 64)).cumsum(axis=1)
    corpus = pa.table({"id": np.arange(4000), "vector": list(vectors)})
    CountingTileSearch(5, search.EUCLIDEAN, True, (16, 4, 2)).best(corpus[:50], corpus)
    assert 0 < sum(candidate_counts) < 0.05 * 50 * 4000


@pytest.mark.parametrize("metric", [search.INNER_PRODUCT, search.EUCLIDEAN])
def test_prunes_most_random_vector_pairs_before_exact_scoring(metric):
    scored_counts = []

    class CountingTileSearch(search.TileSearch):
        def survivors(self, *args):
            pairs = super().survivors(*args)
            scored_counts.append(len(pairs[0]))
            return pairs

    vectors = np.random.default_rng(0).normal(size=(4000, 64))
    corpus = pa.table({"id": np.arange(4000), "vector": list(vectors)})
    CountingTileSearch(5, metric, True, (16, 4, 2)).best(corpus[:50], corpus)
    assert sum(scored_counts) < 0.05 * 50 * 4000


@pytest.mark.parametrize("metric", [search.INNER_PRODUCT, search.EUCLIDEAN])
@pytest.mark.parametrize("offset", [0, 2**27])
def test_rounding_preserves_ties_and_near_ties_with_duplicate_ids(metric, offset):
    rng = np.random.default_rng(2)
    vectors = offset + rng.integers(0, 2, (600, 7))
    ids = rng.integers(0, 300, 600)
    corpus = pa.table({"id": ids, "vector": list(vectors)})
    for query in range(10):
        distances = ((vectors - vectors[query]) ** 2).sum(axis=1)
        scores = -distances if metric == search.EUCLIDEAN else vectors @ vectors[query]
        top_k = [row for row in np.lexsort((ids, -scores)) if ids[row] != ids[query]][
            :5
        ]
        result = search.TileSearch(5, metric, True, (16, 4, 2)).best(
            corpus[query : query + 1], corpus
        )
        assert result["id"].to_pylist() == ids[top_k].tolist()
        assert result["score"].to_pylist() == scores[top_k].tolist()


@pytest.mark.parametrize(
    ("metric", "kind", "unit"),
    [(search.INNER_PRODUCT, "int", 1), (search.EUCLIDEAN, "float", 0.25)],
)
@pytest.mark.usefixtures("as_on_a_cluster")
def test_ties_and_heavily_duplicated_vector_across_blocks(spark, metric, kind, unit):
    vectors = np.random.default_rng(1).integers(-2, 3, (900, 21)) * unit
    vectors[::3] = vectors[0]
    schema = f"vec_id long, embedding array<{kind}>"
    corpus_df = create_small_dataframe(spark, list(enumerate(vectors.tolist())), schema)
    expected = []
    for query in range(0, 900, 10):
        distances = ((vectors - vectors[query]) ** 2).sum(axis=1)
        scores = -distances if metric == search.EUCLIDEAN else vectors @ vectors[query]
        top_k = [
            int(row) for row in np.argsort(-scores, kind="stable") if row != query
        ][:4]
        expected += [
            (query, rank, row, scores[row].item()) for rank, row in enumerate(top_k, 1)
        ]
    queries_df = corpus_df.filter("vec_id % 10 = 0")
    result = search.search_top_k(
        corpus_df, queries_df, 4, metric, rows_per_block=200, queries_per_block=40
    )
    assert_rows_equal(result, expected)


def test_edge_case_vectors_duplicate_rows_and_column_name_collisions(spark):
    vectors = [
        [1, 2],
        None,
        [None, 1],
        [math.nan, 1],
        [-math.inf, 1],
        [],
        [3],
        [1, 1, 9],
    ]
    rows = [*enumerate(vectors), (6, [3]), (0, [1, 2]), (None, [9, 9])]
    schema = "vec_id long, embedding array<double>, score string, id string"
    corpus_df = create_small_dataframe(
        spark, [(*row, "x", "y") for row in rows], schema
    )
    result = search.search_top_k(corpus_df, corpus_df.filter("vec_id < 5"), k=9)
    assert_rows_equal(
        result, [(0, 1, 6, 3.0), (0, 2, 6, 3.0), (0, 3, 7, 3.0), (0, 4, 5, 0.0)]
    )
    assert search.search_top_k(corpus_df.limit(0), corpus_df, 1).collect() == []
    assert search.search_top_k(corpus_df, corpus_df.limit(0), 1).collect() == []


def test_large_integer_scores_are_exact_or_raise_on_overflow(spark):
    big = 2**31
    vectors = [[big, 1], [big, 1], [big, 2], [big * big, 0]]
    corpus_df = create_small_dataframe(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<long>"
    )
    queries_df = corpus_df.filter("vec_id = 0")
    assert search.search_top_k(
        corpus_df.filter("vec_id < 3"), queries_df, 1
    ).collect() == [(0, 1, 2, big * big + 2)]
    with pytest.raises(PythonException, match="64 bits"):
        search.search_top_k(corpus_df, queries_df, 1).collect()


def test_stored_embeddings_match_reference(spark, market_dir):
    result = queries.nearest_vectors(spark, market_dir)
    assert_matches_definition(result, "nearest_vectors", market_dir)
