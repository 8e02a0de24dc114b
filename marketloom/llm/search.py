"""Exact top-k vector search, pruned by segment means and deviations at several resolutions.

Split two vectors into segments of length ``l``, with means ``m`` and standard deviations ``s``.
Their squared distance is at least the sum of ``l * ((m - m')**2 + (s - s')**2)``, and shorter
segments tighten that bound. Given the norms, it also yields an upper bound on their inner product.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, forall, lit, pmod, sequence
from pyspark.sql.types import IntegralType

from marketloom.llm.workers import prepare_workers, iter_slices
from marketloom.operators.ordering import top_n_per_group

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

_ROW_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 8192
# Tolerance, relative to the squared norms, that keeps the bounds valid despite rounding error.
_BOUND_TOLERANCE = 1e-9
# A score is guaranteed to fit in 64 bits if the two squared norms sum to less than this.
_LARGE_NORM_THRESHOLD = 2**61


def search_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_self: bool = True,
    segment_lengths: Sequence[int] = (16, 4, 2),
    rows_per_block: int = 16_384,
    queries_per_block: int = 4096,
) -> DataFrame:
    """Return the top ``k`` rows per query: ``query_id``, 1-based ``rank``, id column and ``score``.

    The score is the inner product, or the negated squared distance for :data:`EUCLIDEAN`. Integer
    vectors produce exact ``long`` scores and raise an error on 64-bit overflow. Ties are broken by
    the smaller id, and ``exclude_self`` excludes rows with the same id as the query. Both inputs
    are hash-partitioned into blocks and each task processes one pair of blocks (a tile), so neither
    input is broadcast.

    Rows and queries are skipped if their id or vector is null or any element is null, NaN or
    infinite. Shorter vectors, including empty ones, are zero-padded. Duplicate rows can occupy
    multiple ranks, while duplicate queries are deduplicated. Other columns are ignored. If there
    are fewer than ``k`` rows, all are returned; if either input is empty, the result is empty.
    """
    if metric not in (INNER_PRODUCT, EUCLIDEAN) or k < 1:
        raise ValueError(f"Need k >= 1 and the metric {INNER_PRODUCT} or {EUCLIDEAN}")
    prepare_workers(rows.sparkSession)
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (rows, queries)
    ]
    value_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    rows = _filter_valid_vectors(rows, id_column, vector_column, value_type)
    queries = _filter_valid_vectors(
        queries, id_column, vector_column, value_type
    ).distinct()
    n_row_blocks = math.ceil(max(rows.count(), 1) / rows_per_block)
    n_query_blocks = math.ceil(max(queries.count(), 1) / queries_per_block)

    def assign_tiles(
        df: DataFrame,
        block_column: str,
        n_blocks: int,
        other_column: str,
        n_other_blocks: int,
    ) -> DataFrame:
        bucketed = df.withColumn(block_column, pmod(F.hash("id"), lit(n_blocks)))
        return bucketed.withColumn(
            other_column, explode(sequence(lit(0), lit(n_other_blocks - 1)))
        )

    tile_search = TileSearch(k, metric, exclude_self, tuple(segment_lengths))
    tile_keys = ["query_block", "row_block"]
    tile_results = (
        assign_tiles(queries, "query_block", n_query_blocks, "row_block", n_row_blocks)
        .groupBy(tile_keys)
        .cogroup(
            assign_tiles(
                rows, "row_block", n_row_blocks, "query_block", n_query_blocks
            ).groupBy(tile_keys)
        )
        .applyInArrow(
            lambda query_table, row_table: tile_search.best(query_table, row_table),
            f"query_id long, id long, score {value_type}",
        )
    )
    ranked = top_n_per_group(tile_results, "query_id", [desc("score"), "id"], k, "rank")
    return ranked.select("query_id", "rank", col("id").alias(id_column), "score")


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled to lower-bound the vector distances."""
    padded = np.pad(
        vectors.astype(float), [(0, 0), (0, -vectors.shape[1] % segment_length)]
    )
    segments = padded.reshape(
        len(vectors), padded.shape[1] // segment_length, segment_length
    )
    return math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


class _VectorBlock:
    """A block of query or row vectors, with squared norms and coarse-to-fine segment statistics."""

    def __init__(self, table: pa.Table, dim: int, segment_lengths: Sequence[int]):
        list_array = table["vector"].combine_chunks()
        values = list_array.flatten().to_numpy()
        self.ids = table["id"].to_numpy()
        self.vectors = np.zeros((len(list_array), dim), values.dtype)
        self.vectors[
            np.arange(dim) < pc.list_value_length(list_array).to_numpy()[:, None]
        ] = values
        self.norms = np.square(self.vectors, dtype=float).sum(axis=1)
        self.levels = [
            segment_statistics(self.vectors, length) for length in segment_lengths
        ]


@dataclass(frozen=True)
class TileSearch:
    """Top-k search of one block of queries against one block of rows."""

    k: int
    metric: str
    skip_own: bool
    segment_lengths: tuple[int, ...]

    def best(self, query_table: pa.Table, row_table: pa.Table) -> pa.Table:
        """Return each query's top-k ``query_id, id, score``. Both inputs have ``id, vector``."""
        max_lengths = [
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (query_table, row_table)
        ]
        dim = max(length or 0 for length in max_lengths)
        queries, rows = (
            _VectorBlock(table, dim, self.segment_lengths)
            for table in (query_table, row_table)
        )
        thresholds = np.full(len(query_table), -np.inf)
        top_k = [
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, rows.vectors.dtype),
        ]
        start = 0
        while start < len(row_table):
            # Start with small batches to establish pruning thresholds before scanning most rows.
            batch = np.arange(
                start, min(start + min(start + 16, _ROW_BATCH_SIZE), len(row_table))
            )
            query_idx, row_idx = self.survivors(queries, rows, batch, thresholds)
            batch_results = (
                query_idx,
                rows.ids[row_idx],
                self._scores(queries, rows, query_idx, row_idx),
            )
            query_idx, ids, scores = (
                np.concatenate(pair) for pair in zip(top_k, batch_results, strict=True)
            )
            order = np.lexsort((ids, -scores, query_idx))
            rank = np.arange(len(order)) - query_idx[order].searchsorted(
                query_idx[order]
            )
            kth_idx = order[rank == self.k - 1]
            thresholds[query_idx[kth_idx]] = scores[kth_idx]
            top_k = [
                values[order[rank < self.k]] for values in (query_idx, ids, scores)
            ]
            start += len(batch)
        return pa.table(
            {"query_id": queries.ids[top_k[0]], "id": top_k[1], "score": top_k[2]}
        )

    def survivors(
        self,
        queries: _VectorBlock,
        rows: _VectorBlock,
        row_idx: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of the candidate pairs that need exact scoring.

        The segment bounds prune noise-like vectors poorly. One matrix multiplication scores the
        remaining pairs up to rounding error, which is much cheaper than gathering, scoring and
        sorting them pair by pair.
        """
        query_idx, row_idx, candidate_mask = self.within_bounds(
            queries, rows, row_idx, thresholds
        )
        norms = queries.norms[query_idx], rows.norms[row_idx]
        # Only exact scoring detects overflow, so skip this filter for vectors with large norms.
        if (
            sum(block_norms.max(initial=0) for block_norms in norms)
            < _LARGE_NORM_THRESHOLD
        ):
            products = (
                queries.vectors[query_idx].astype(float)
                @ rows.vectors[row_idx].astype(float).T
            )
            candidate_mask &= self._may_reach(products, *norms, thresholds[query_idx])
        query_pos, row_pos = np.divmod(np.flatnonzero(candidate_mask), len(row_idx))
        return query_idx[query_pos], row_idx[row_pos]

    def within_bounds(
        self,
        queries: _VectorBlock,
        rows: _VectorBlock,
        row_idx: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune at each resolution and return the remaining query and row indices and pair mask."""
        query_idx = np.arange(len(queries.ids))
        candidate_mask = (queries.ids[:, None] != rows.ids[row_idx]) | (
            not self.skip_own
        )
        for query_stats, row_stats in zip(queries.levels, rows.levels, strict=True):
            norms = queries.norms[query_idx], rows.norms[row_idx]
            candidate_mask &= self._may_reach(
                query_stats[query_idx] @ row_stats[row_idx].T,
                *norms,
                thresholds[query_idx],
            )
            query_mask = candidate_mask.any(axis=1)
            row_mask = candidate_mask.any(axis=0)
            query_idx = query_idx[query_mask]
            row_idx = row_idx[row_mask]
            candidate_mask = candidate_mask[query_mask].compress(row_mask, axis=1)
        return query_idx, row_idx, candidate_mask

    def _may_reach(
        self,
        products: np.ndarray,
        query_norms: np.ndarray,
        row_norms: np.ndarray,
        thresholds: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the pairs whose inner product upper bound can meet the score threshold.

        ``query_norms`` and ``row_norms`` are squared norms. The query terms are moved to the other
        side of the inequality, so each pair costs one addition. Modifies ``products`` in place.
        """
        scale, weight = (
            (2, (_BOUND_TOLERANCE - 1) / 2)
            if self.metric == EUCLIDEAN
            else (1, _BOUND_TOLERANCE / 2)
        )
        products += weight * row_norms
        return ~(products < (thresholds / scale - weight * query_norms)[:, None])

    def _scores(
        self,
        queries: _VectorBlock,
        rows: _VectorBlock,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
    ) -> np.ndarray:
        def score_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            if self.metric == EUCLIDEAN:
                left, right = left - right, right - left
            return np.einsum("ij,ij->i", left, right)

        scores = np.empty(len(query_idx), rows.vectors.dtype)
        for batch in iter_slices(len(query_idx), _PAIR_BATCH_SIZE):
            left, right = (
                queries.vectors[query_idx[batch]],
                rows.vectors[row_idx[batch]],
            )
            scores[batch] = score_pairs(left, right)
            may_overflow = (
                queries.norms[query_idx[batch]] + rows.norms[row_idx[batch]]
                >= _LARGE_NORM_THRESHOLD
            )
            approx_scores = score_pairs(
                left[may_overflow].astype(float), right[may_overflow].astype(float)
            )
            if scores.dtype.kind == "i" and (abs(approx_scores) >= 2**63).any():
                raise OverflowError(
                    "A score does not fit 64 bits; scale the vectors down"
                )
        return scores


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, value_type: str
) -> DataFrame:
    """Return ``id, vector`` for the rows with a non-null id and only finite elements."""
    vectors = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast(f"array<{value_type}>").alias("vector"),
    )
    all_finite = forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    return vectors.filter(col("id").isNotNull() & all_finite)
