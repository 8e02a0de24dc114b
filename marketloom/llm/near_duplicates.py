"""Near-duplicate detection: LSH forest candidate generation with exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated.
2. The LSH forest generates candidate pairs, whose connected components form candidate clusters
   (the ``family`` column).
3. Each cluster is verified exactly, in size-bounded tiles that return only spanning edges.
4. Splitting an oversized bucket on a longer prefix can separate two similar sets. Only the affected
   documents get an exact search, so that the bucket size limit does not lose any edges.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    when,
)
from xxhash import xxh3_128_digest

from marketloom.llm.columns import unique_column_name
from marketloom.llm.components import find_connected_components
from marketloom.llm.exact_links import JaccardVerifier
from marketloom.llm.lsh_forest import LSHCandidates, LSHForest
from marketloom.llm.workers import prepare_workers
from marketloom.operators.joins import join_lookup, union_by_name
from marketloom.sources.workspace import materialize

_SIGNATURE_SCHEMA = (
    "n_shingles long, fingerprint binary, signature binary, sketch array<long>"
)


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 2_000_000,
) -> DataFrame:
    """Group near-duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` per document.

    A document's shingle set contains the 64-bit hashes of its distinct ``shingle_size``-word
    n-grams, with A-Z lowercased; a shorter document yields a single shingle. Two documents match if
    the Jaccard similarity of their full sets is at least ``threshold``. Each connected component
    of matches is identified by its smallest integer id, and that document is kept. A task compares
    two blocks of about ``block_bytes`` of text at a time.

    Null, empty or blank texts have no shingles and never match. Rows with a null id never match
    either; they get a null group and are kept. Ids are expected to be unique: duplicate rows
    produce duplicate results, and different texts with the same smallest id share a group. Long
    texts are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    if not 0.3 <= threshold <= 1:
        raise ValueError("The threshold must be from 0.3 to 1")
    prepare_workers(docs.sparkSession)
    verifier = JaccardVerifier(
        Fraction(threshold).limit_denominator(), shingle_size, block_bytes
    )
    forest = LSHForest(threshold)
    texts = docs.select(
        col(id_column).cast("long").alias("node"), col(text_column).alias("text")
    )

    signatures = materialize(_compute_signatures(texts, verifier, forest))
    distinct_sets = materialize(
        signatures.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("node"), first("signature"), first("sketch"))
        .toDF("fingerprint", "node", "signature", "sketch")
    )
    candidate_nodes = _summarize_candidate_nodes(forest.candidates(distinct_sets))
    # Use a shuffle hash join, built on the small id side, to avoid sorting the texts at any scale.
    candidate_texts = (
        candidate_nodes.hint("shuffle_hash").join(texts, "node").distinct()
    )
    components = verifier.components(materialize(candidate_texts))

    component_lookup = distinct_sets.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component")
    )
    component_id = coalesce("component", "node")
    return join_lookup(signatures, component_lookup, "fingerprint", "left").select(
        col("node").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that :func:`near_duplicate_groups` keeps, with all their columns.

    An id with multiple rows is retained if any of them is kept, so that no group loses its last
    document. Only the rows of such ids are then deduplicated by id and text.
    """
    groups = near_duplicate_groups(
        docs, threshold, shingle_size, id_column, text_column
    )
    join_key = unique_column_name(docs, "key")
    flagged_ids = materialize(
        groups.groupBy(col(id_column).alias(join_key))
        .agg(bool_or("kept").alias("kept"), (count("*") > 1).alias("is_repeated"))
        .filter(~col("kept") | col("is_repeated"))
    )
    join_condition = col(id_column).eqNullSafe(col(join_key))
    # Use a shuffle hash join, built on the small id side, to avoid sorting the texts at any scale.
    unique_id_docs = docs.join(
        flagged_ids.select(join_key).hint("shuffle_hash"), join_condition, "left_anti"
    )
    duplicate_ids = flagged_ids.filter("kept").select(join_key)
    if duplicate_ids.isEmpty():
        return unique_id_docs
    duplicate_id_docs = docs.join(
        duplicate_ids.hint("shuffle_hash"), join_condition, "left_semi"
    )
    return unique_id_docs.union(
        duplicate_id_docs.dropDuplicates([id_column, text_column])
    )


def _summarize_candidate_nodes(candidates: LSHCandidates) -> DataFrame:
    """Return the cluster and mean pair distance of each node in a pair or an oversized bucket."""
    pairs = materialize(candidates.pairs)
    endpoints = pairs.select(explode(array("a", "b")).alias("node"), "differing")
    return (
        union_by_name(
            [endpoints, candidates.crowded.withColumn("is_crowded", lit(True))]
        )
        .groupBy("node")
        .agg(
            avg("differing").alias("remoteness"),
            bool_or("is_crowded").alias("is_crowded"),
        )
        .join(find_connected_components(pairs).toDF("node", "family"), "node", "left")
    )


def _compute_signatures(
    texts: DataFrame, verifier: JaccardVerifier, forest: LSHForest
) -> DataFrame:
    """Compute each row's shingle count, signature and, if matchable, 128-bit set fingerprint."""

    def compute_batch_signatures(batch: pa.Array) -> pa.Array:
        shingle_sets = verifier.sets(batch)
        signatures, sketches = zip(*map(forest.sign, shingle_sets), strict=True)
        return pa.record_batch(
            {
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "signature": signatures,
                "sketch": sketches,
            }
        ).to_struct_array()

    is_matchable = col("node").isNotNull() & (col("n_shingles") > 0)
    return (
        texts.select(
            "node",
            arrow_udf(compute_batch_signatures, _SIGNATURE_SCHEMA)("text").alias(
                "signed"
            ),
        )
        .select("node", "signed.*")
        .withColumn("fingerprint", when(is_matchable, col("fingerprint")))
    )
