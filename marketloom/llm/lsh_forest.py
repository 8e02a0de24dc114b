"""An LSH forest over MinHash signatures that generates candidate pairs of similar shingle sets.

Each tree is the corpus sorted by one band of the signature. Sets with a long common prefix sort
next to each other, so a fixed lookahead finds candidates even when the prefixes are heavily skewed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    lit,
    lpad,
    sequence,
    spark_partition_id,
    substring,
    unhex,
)

from marketloom.llm.components import EDGE_SCHEMA
from marketloom.llm.shingles import (
    HASH_MULTIPLIER,
    minhash_signature,
    permutation_multipliers,
)
from marketloom.llm.workers import flatten_to_bytes
from marketloom.sources.workspace import materialize

# Number of 16-bit MinHash values per tree, and the minimum common prefix length of a candidate.
MAX_DEPTH = 8
MIN_DEPTH = 4
# A region is the shallowest subtree with at most this many sets.
REGION_SIZE = 8

_KEY_BYTES = 2 * MAX_DEPTH


class LSHCandidates(NamedTuple):
    """LSH search results. Two similar sets either appear in ``pairs`` or are both in ``crowded``.

    Attributes:
        pairs: Node pairs ``a < b``, with the Hamming distance of their sketches as ``differing``.
        crowded: Each ``node`` that shares its :data:`MIN_DEPTH` prefix with at least
            :data:`REGION_SIZE` others in some tree. May contain duplicates.
    """

    pairs: DataFrame
    crowded: DataFrame


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest in which sets of Jaccard similarity ``threshold`` almost surely collide.

    ``miss_rate`` bounds both the probability that no tree gives them a common prefix of
    :data:`MIN_DEPTH` values and the probability that the sketch filter rejects them.
    """

    threshold: float
    miss_rate: float = 1e-6

    @cached_property
    def trees(self) -> int:
        """The number of trees needed to meet ``miss_rate``."""
        tree_miss_rate = max(1 - self.threshold**MIN_DEPTH, self.miss_rate)
        return math.ceil(math.log(self.miss_rate) / math.log(tree_miss_rate))

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return permutation_multipliers(self.trees * MAX_DEPTH)

    def sign(self, shingles: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return a set's ``signature`` and its ``sketch`` (four bits per value, packed by tree)."""
        values = (
            minhash_signature(shingles, self._multipliers) * HASH_MULTIPLIER
        ) >> 48
        nibbles = (values & 15).astype(np.int64).reshape(-1, MAX_DEPTH)
        return values.astype("<u2").tobytes(), nibbles @ 16 ** np.arange(MAX_DEPTH)

    def candidates(self, signatures: DataFrame) -> LSHCandidates:
        """Generate candidate pairs from rows of ``node, signature, sketch``.

        In each tree, a set is paired with fewer than :data:`REGION_SIZE` following sets, so the
        number of pairs is linear in the corpus size.
        """
        tree = explode(sequence(lit(0), lit(self.trees - 1))).alias("tree")
        key = concat(
            unhex(lpad(F.hex("tree"), 4, "0")),
            substring("signature", col("tree") * _KEY_BYTES + 1, _KEY_BYTES),
        )
        entries = signatures.select("node", "signature", tree).select(
            key.alias("key"), col("node").alias("a")
        )
        partition_results = materialize(
            entries.repartitionByRange("key", "a")
            .sortWithinPartitions("key", "a")
            .withColumn("range", spark_partition_id())
            .mapInArrow(_pair_within_partition, "a long, b long, key binary, range int")
        )
        # Even with tiny partitions, a region plus the next row spans at most this many of them.
        boundary_ids = explode(sequence("range", col("range") + REGION_SIZE)).alias(
            "seam"
        )
        boundary_rows = partition_results.filter("b IS NULL").select(
            "key", "a", boundary_ids
        )
        boundary_pairs = boundary_rows.groupBy("seam").applyInArrow(
            _pair_across_partitions, EDGE_SCHEMA
        )
        pairs = (
            partition_results.filter("b IS NOT NULL")
            .select("a", "b")
            .union(boundary_pairs)
        )
        return LSHCandidates(
            self._plausible(
                pairs.filter("a < b").distinct(), signatures.select("node", "sketch")
            ),
            pairs.filter("a = b").select(col("a").alias("node")),
        )

    def _plausible(self, pairs: DataFrame, sketches: DataFrame) -> DataFrame:
        """Keep the pairs whose sketch Hamming distance is within the bound for similar sets."""
        hamming_distance = expr(
            "aggregate(zip_with(left, right, (x, y) -> x ^ y), 0,"
            f" (n, x) -> n + bit_count((x | x >> 1 | x >> 2 | x >> 3) & {0x11111111}))"
        )
        return (
            pairs.join(sketches.toDF("a", "left"), "a")
            .join(sketches.toDF("b", "right"), "b")
            .select("a", "b", hamming_distance.alias("differing"))
            .filter(col("differing") <= self._most_differing())
        )

    def _most_differing(self) -> int:
        """Return the binomial quantile of sketch mismatches; 1 in 16 values collides by chance."""
        n = self.trees * MAX_DEPTH
        p = max(1 - self.threshold, 1e-12) * 15 / 16
        pmf = (
            math.exp(
                math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p)
            )
            for k in range(n + 1)
        )
        return sum(cdf < 1 - self.miss_rate for cdf in accumulate(pmf))


def find_candidate_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of candidate pairs, given sorted rows of tree id and MinHash values.

    Each row is paired with the other rows in its region, whose depth adapts to how many rows share
    the prefix. It is also paired with the next row if they share :data:`MIN_DEPTH` values, which
    connects oversized buckets that no depth can split. A row whose region is deeper than
    :data:`MIN_DEPTH` is also paired with itself to flag it as crowded.
    """
    # lcp[i] is the longest common prefix length of rows i and i + 1, or -1 across trees.
    lcp = (
        np.logical_and.accumulate(keys[1:] == keys[:-1], axis=1).sum(
            axis=1, dtype=np.int8
        )
        - 1
    )
    padded = np.pad(lcp, REGION_SIZE + 1, constant_values=-1)
    window_lcp = sliding_window_view(padded, REGION_SIZE).min(axis=1)
    overflow_depth = sliding_window_view(window_lcp, REGION_SIZE + 1).max(axis=1)[1:-1]
    depth = np.maximum(overflow_depth + 1, MIN_DEPTH)

    rows = [np.flatnonzero(depth > MIN_DEPTH), np.flatnonzero(lcp >= MIN_DEPTH)]
    pair_lcp = lcp
    for offset in range(1, REGION_SIZE - 1):
        pair_lcp = np.minimum(pair_lcp[:-1], lcp[offset:])
        rows.append(np.flatnonzero(pair_lcp >= depth[: len(pair_lcp)]))
    return np.concatenate(rows), np.concatenate(
        [idx + offset for offset, idx in enumerate(rows)]
    )


def _build_pair_table(entries: pa.Table) -> pa.Table:
    keys = (
        flatten_to_bytes(entries["key"].combine_chunks())[0]
        .view(np.uint16)
        .reshape(-1, MAX_DEPTH + 1)
    )
    endpoints = entries["a"].to_numpy()[np.stack(find_candidate_pairs(keys))]
    return pa.table({"a": endpoints.min(axis=0), "b": endpoints.max(axis=0)})


def _pair_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs within a sorted partition, plus its boundary entries with a null ``b``."""

    def to_output_batches(pairs: pa.Table, entries: pa.Table) -> list[pa.RecordBatch]:
        return pa.concat_tables(
            [pairs, entries], promote_options="default"
        ).to_batches()

    tail = None
    for entries in map(pa.table, batches):
        if tail is not None:
            entries = pa.concat_tables([tail, entries])
        pairs = _build_pair_table(entries)
        yield from to_output_batches(pairs, entries[len(tail or ()) : REGION_SIZE])
        tail = entries[max(len(entries) - REGION_SIZE, 0) :]
    if tail is not None:
        yield from to_output_batches(pairs[:0], tail)


def _pair_across_partitions(entries: pa.Table) -> pa.Table:
    """Return the pairs among the boundary entries of consecutive partitions."""
    distinct = entries.group_by(["key", "a"], use_threads=False).aggregate([])
    return _build_pair_table(
        distinct.sort_by([("key", "ascending"), ("a", "ascending")])
    )
