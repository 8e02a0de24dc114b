"""Exact Jaccard verification of near-duplicate candidates, with bounded text size per task."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from marketloom.llm.components import (
    EDGE_SCHEMA,
    find_local_components,
    find_connected_components,
)
from marketloom.llm.shingles import shingle_hashes, sorted_unique, word_hashes
from marketloom.operators.joins import join_lookup
from marketloom.sources.workspace import materialize

# Each text counts as at least this fraction of a block, which caps the number of texts per block.
_MIN_BLOCK_FRACTION = 1 / 500
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class JaccardVerifier:
    """Links texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are hash-partitioned into blocks of about ``block_bytes``. A *tile* is a pair of blocks
    that one task compares at once. Each tile produces fewer edges than it has texts.
    """

    threshold: Fraction
    shingle_words: int
    block_bytes: int

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        tokenized = word_hashes(pc.ascii_lower(texts))
        return [
            sorted_unique(shingle_hashes(words, self.shingle_words))
            for words in tokenized
        ]

    def components(self, candidates: DataFrame) -> DataFrame:
        """Return the connected components of the verified edges as ``node, component`` rows.

        Covers all similar pairs within a ``family`` (candidate group) or between crowded nodes.
        ``candidates`` has ``node``, ``text`` and the nullable columns ``family``, ``remoteness``
        and ``is_crowded``. Each block of a family is compared with the next block and with the hub,
        the member with the lowest ``remoteness``, which is likely the original. This fully resolves
        families of one or two blocks, and connects large groups of duplicates in linear time. The
        remaining candidates are pruned by :meth:`_undecided` and then compared exhaustively.
        """
        hub = F.min(struct("remoteness", "node"))["node"].alias("hub")
        sizes = (
            candidates.filter("family IS NOT NULL")
            .groupBy("family")
            .agg(self._size(), hub)
        )
        with_sizes = join_lookup(candidates, materialize(sizes), "family", "left")
        num_blocks = ceil("size")
        block = pmod(xxhash64("node"), num_blocks)
        last_tile = greatest(num_blocks - 2, lit(0))
        tiles = when(col("node") == col("hub"), sequence(lit(0), last_tile)).otherwise(
            sequence(greatest(block - 1, lit(0)), least(block, last_tile))
        )
        first_pass = find_connected_components(
            self._links(with_sizes.filter("family IS NOT NULL"), tiles)
        )

        unresolved = materialize(
            with_sizes.filter(col("is_crowded") | (num_blocks > 2))
            .join(first_pass, "node", "left")
            .select("node", coalesce("component", "node").alias("component"), "text")
        )
        anchors = materialize(self._undecided(unresolved))
        if anchors.isEmpty():
            return first_pass
        families = find_connected_components(
            anchors.select("component", "anchor").distinct().toDF("a", "b")
        )
        remaining = unresolved.join(anchors, "node", "left_semi")
        cross_edges = self._between_components(
            join_lookup(remaining, families.toDF("component", "family"), "component")
        )
        return find_connected_components(first_pass.toDF("a", "b").union(cross_edges))

    def _undecided(self, members: DataFrame) -> DataFrame:
        """Return ``node, component, anchor`` for members that could link two components.

        Members that could be linked share an anchor. Such an edge depends on *cross-component*
        shingles, which occur in more than one component and must make up at least ``threshold`` of
        both sets. This excludes texts that only quote a common passage. Two similar sets must also
        share one of their rarest cross-component shingles (prefix filtering). A set is pruned if
        its similarity upper bound is below the threshold for every such shingle. The anchor is the
        minimum component id among the shingle's remaining sets.
        """

        def compute_shingles(texts: pa.Array) -> pa.Array:
            signed_hashes = [hashes.view(np.int64) for hashes in self.sets(texts)]
            return pa.array(signed_hashes, pa.list_(pa.int64()))

        numerator, denominator = self.threshold.as_integer_ratio()
        node_shingles = (
            members.withColumn(
                "set", arrow_udf(compute_shingles, "array<long>")("text")
            )
            .withColumn("size", F.size("set").cast("long"))
            .select("node", "component", "size", explode_outer("set").alias("shingle"))
        )
        size, shared = col("size"), col("shared")
        cross_shingles = materialize(
            _find_cross_component_shingles(node_shingles).select("shingle", "holders")
        )
        rarest_first = sort_array(collect_set(struct("holders", "shingle")))["shingle"]
        prefix_len = greatest(
            shared - ceil(size * numerator / denominator) + 1, lit(0)
        ).cast("int")
        prefixes = materialize(
            join_lookup(node_shingles, cross_shingles, "shingle")
            .groupBy("node", "component", "size")
            .agg(count("*").alias("shared"), rarest_first.alias("shingle"))
            .withColumn("shingle", explode(F.slice("shingle", 1, prefix_len)))
        )
        lower_bounds = prefixes.groupBy("shingle").agg(
            F.min(size).alias("least_size"),
            F.min(size - shared).alias("least_unshared"),
        )
        min_union_size = size + greatest("least_unshared", col("least_size") - shared)
        candidates = materialize(
            join_lookup(prefixes, lower_bounds, "shingle")
            .filter(shared * denominator >= min_union_size * numerator)
            .select("node", "component", "shingle")
        )
        with_anchors = join_lookup(
            candidates, _find_cross_component_shingles(candidates), "shingle"
        )
        return with_anchors.select("node", "component", "anchor")

    def _between_components(self, members: DataFrame) -> DataFrame:
        """Return the edges between the components of each family.

        The largest component (the core) is not compared with itself, so the cost is proportional to
        the size of the family times the size of its other components.
        """
        core_size = F.max("size")
        layouts = (
            members.groupBy("family", "component")
            .agg(self._size())
            .groupBy("family")
            .agg(
                F.max(struct("size", "component"))["component"].alias("core"),
                ceil(core_size).alias("core_blocks"),
                greatest(ceil(F.sum("size") - core_size), lit(1)).alias("outer_blocks"),
            )
        )
        in_core = col("component") == col("core")
        num_outer = col("outer_blocks")
        node_hash = xxhash64("node")
        block = when(in_core, num_outer + pmod(node_hash, "core_blocks")).otherwise(
            pmod(node_hash, num_outer)
        )
        num_tiles = when(in_core, num_outer).otherwise(num_outer + col("core_blocks"))
        tiles = transform(
            sequence(lit(0), num_tiles - 1),
            lambda other: greatest("block", other) * num_outer + least("block", other),
        )
        with_layout = join_lookup(members, materialize(layouts), "family")
        return self._links(
            with_layout.withColumns({"block": block, "node": col("component")}), tiles
        )

    def _size(self) -> Column:
        """Return an aggregate expression for the total text size, measured in blocks."""
        min_bytes = lit(int(self.block_bytes * _MIN_BLOCK_FRACTION))
        return (
            F.sum(greatest(octet_length("text"), min_bytes)) / self.block_bytes
        ).alias("size")

    def _links(self, members: DataFrame, tiles: Column) -> DataFrame:
        """Replicate each member to its ``tiles`` and return spanning edges per family and tile."""
        tiled = members.select("family", explode(tiles).alias("tile"), "node", "text")
        return tiled.groupBy("family", "tile").applyInArrow(
            lambda tile: self._spanning_links(tile), EDGE_SCHEMA
        )

    def _spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return a minimal edge set with the same connectivity as all similar pairs in the tile."""
        sets = self.sets(tile["text"].combine_chunks())
        sizes = np.array([len(s) for s in sets])
        intersection = _pairwise_intersection_sizes(sets)
        union = np.maximum(sizes[:, None] + sizes - intersection, 1)
        is_similar = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        nodes, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
        a, b = np.nonzero(np.triu(is_similar, 1))
        roots = nodes[find_local_components(len(nodes), node_idx[a], node_idx[b])]
        return pa.table({"a": roots[roots != nodes], "b": nodes[roots != nodes]})


def _find_cross_component_shingles(node_shingles: DataFrame) -> DataFrame:
    """Return each ``shingle`` that occurs in more than one component.

    ``holders`` is its row count and ``anchor`` is its minimum component id.
    """
    return (
        node_shingles.groupBy("shingle")
        .agg(count("*"), F.min("component"), F.max("component"))
        .toDF("shingle", "holders", "anchor", "last")
        .filter(col("anchor") < col("last"))
    )


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every pair of sets by multiplying incidence matrices."""
    shingles = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, first_idx, inverse, counts = np.unique(
        shingles, return_index=True, return_inverse=True, return_counts=True
    )
    # Skip shingles that occur in only one set. Indexing the rest by first occurrence keeps the
    # shingles of unrelated sets in different batches, so each matrix product stays small.
    shared_idx = np.flatnonzero(counts[inverse] > 1)
    shingle_ids = np.unique(first_idx[inverse[shared_idx]], return_inverse=True)[1]
    batch_ids, col_idx = np.divmod(shingle_ids, _SHINGLE_BATCH_SIZE)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for batch in np.split(
        batch_ids.argsort(kind="stable"), np.bincount(batch_ids).cumsum()
    )[:-1]:
        batch_sets, row_idx = np.unique(set_ids[shared_idx[batch]], return_inverse=True)
        incidence = np.zeros((len(batch_sets), col_idx[batch].max() + 1), np.float32)
        incidence[row_idx, col_idx[batch]] = 1
        intersections[np.ix_(batch_sets, batch_sets)] += (
            incidence @ incidence.T
        ).astype(np.int64)
    return intersections
