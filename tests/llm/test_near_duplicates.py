"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from marketloom.llm import lsh_forest, queries
from marketloom.llm.components import EDGE_SCHEMA, find_connected_components
from marketloom.llm.exact_links import JaccardVerifier
from marketloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from marketloom.llm.workers import prepare_workers
from marketloom.sources.workspace import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words, read_stored_rows
from tests.support import assert_rows_equal, get_final_plan


def reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            small, large = sorted((components[a], components[b]), key=len)
            large |= small
            components.update(dict.fromkeys(small, large))
    return {node: min(members) for node, members in components.items()}


def reference_duplicate_groups(
    texts: list[str | None], threshold_pct: int
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }

    def is_similar(a: set, b: set) -> bool:
        passes_size_filter = a and 100 * min(len(a), len(b)) >= threshold_pct * max(
            len(a), len(b)
        )
        return passes_size_filter and (100 + threshold_pct) * len(
            a & b
        ) >= threshold_pct * (len(a) + len(b))

    shingle_sets = [get_shingles(text) for text in texts]
    nodes = range(len(shingle_sets))
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    group_ids = reference_components(nodes, edges)
    return [
        (node, len(shingle_sets[node]), group_ids[node], group_ids[node] == node)
        for node in nodes
    ]


def make_near_duplicate(text: str, num_changes: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def test_only_oversized_regions_are_split_by_longer_prefixes():
    sparse = [[0, 1, 1, 1, 1, n, 0, 0, 0] for n in range(3)]
    dense = [[0, 2, 2, 2, 2, n // 3, n, 0, 0] for n in range(12)]
    unrelated = [[0, 2, 2, 2, 3, 0, 0, 0, 0], [1, 2, 2, 2, 3, 0, 0, 0, 0]]
    pairs = set(
        zip(
            *lsh_forest.find_candidate_pairs(np.array(sparse + dense + unrelated)),
            strict=True,
        )
    )
    region_pairs = {
        pair
        for start in range(0, 15, 3)
        for pair in combinations(range(start, start + 3), 2)
    }
    assert pairs == region_pairs | {(5, 6), (8, 9), (11, 12)} | {
        (n, n) for n in range(3, 15)
    }


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("size", [8, 9, 400])
def test_regions_span_batch_and_partition_boundaries(spark, configure, size):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    prepare_workers(spark)
    forest = lsh_forest.LSHForest(threshold=1.0)
    signature, sketch = forest.sign(np.array([5], np.uint64))
    rows = [(node, signature, sketch.tolist()) for node in range(size)]
    signatures_df = create_small_dataframe(
        spark, rows, "node long, signature binary, sketch array<long>"
    )
    pairs, crowded = (
        {row[:2] for row in df.collect()} for df in forest.candidates(signatures_df)
    )
    assert forest.trees == 1 and len(pairs) < size * lsh_forest.REGION_SIZE
    if size <= lsh_forest.REGION_SIZE:
        assert pairs == set(combinations(range(size), 2)) and not crowded
    else:
        assert (
            pairs >= {(node, node + 1) for node in range(size - 1)}
            and len(crowded) == size
        )


def test_connected_components_of_chain_and_star_over_multiple_passes(spark):
    ids = random.Random(0).sample(range(-(10**6), 10**6), 3000)
    edges = [
        *zip(ids[:1500], ids[1:1501], strict=True),
        *[(ids[1600], n) for n in ids[1600:2900]],
    ]
    edges += [(ids[-1], ids[-2]), (ids[-1], ids[-2]), (ids[-3], ids[-3])]
    result = find_connected_components(
        create_small_dataframe(spark, edges, EDGE_SCHEMA), links_per_task=300
    )
    assert_rows_equal(
        result, reference_components({n for edge in edges for n in edge}, edges).items()
    )


def test_edge_case_texts_long_texts_and_threshold_boundary(spark):
    words = random_words(0, 24).split()
    long_text = random_words(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "WORD\n",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        long_text,
        long_text + " and more",
    ]
    # Sharing 17 of 20 shingles meets the threshold exactly; 16 of 20 is below it, 16 of 17 above.
    texts += [" ".join(words[:size]) for size in (20, 24, 21)] + [" ".join(words[4:])]
    result = near_duplicate_groups(documents(spark, texts), threshold=0.85)
    assert_rows_equal(result, reference_duplicate_groups(texts, 85))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_duplicate_clusters_have_no_false_negatives(spark):
    rng = random.Random(0)
    original = random_words(1, 150)
    chain_text = random_words(2, 120)
    boilerplate = random_words(3, 100)
    # Most of these variants meet the threshold only against the original, not against each other.
    texts = [
        make_near_duplicate(original, rng.choice([3, 3, 4]), rng) for _ in range(250)
    ] + [original] * 100
    for _ in range(80):
        texts.append(
            chain_text := make_near_duplicate(chain_text, rng.choice([1, 2, 2, 3]), rng)
        )
    texts += [
        f"{boilerplate} {random_words(seed, rng.randint(8, 60))}"
        for seed in range(10, 160)
    ]
    rng.shuffle(texts)
    result = near_duplicate_groups(documents(spark, texts), block_bytes=25_000)
    assert_rows_equal(result, reference_duplicate_groups(texts, 80))


def test_groups_variants_of_one_original_without_all_pairs_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr(JaccardVerifier, "_between_components")
    rng = random.Random(0)
    original = random_words(1, 150)
    texts = [
        make_near_duplicate(original, rng.choice([3, 3, 4]), rng) for _ in range(400)
    ] + [original]
    result = near_duplicate_groups(documents(spark, texts), block_bytes=25_000)
    assert_rows_equal(result, reference_duplicate_groups(texts, 80))


def test_exact_search_finds_all_groups_without_lsh(spark):
    rng = random.Random(0)
    words = random_words(0, 60).split()
    starts = [rng.randint(0, 30) for _ in range(250)]
    excerpts = [" ".join(words[start : start + rng.randint(1, 30)]) for start in starts]
    texts = [
        f"{text} {random_words(seed, rng.randint(0, 4))}"
        for seed, text in enumerate(excerpts, 1)
    ]
    schema = (
        "node long, text string, family long, remoteness double, is_crowded boolean"
    )
    candidates_df = create_small_dataframe(
        spark, [(*row, None, None, True) for row in enumerate(texts)], schema
    )
    actual = dict(
        JaccardVerifier(Fraction(4, 5), 5, block_bytes=3000)
        .components(candidates_df)
        .collect()
    )
    assert all(
        actual.get(node, node) == group
        for node, _, group, _ in reference_duplicate_groups(texts, 80)
    )


def test_finds_duplicate_pair_among_many_documents_sharing_a_passage(spark):
    passage = random_words(0, 104)
    texts = [f"{passage} {random_words(seed, 75)}" for seed in range(1, 6000)]
    texts[100], texts[5000] = (
        f"{passage} {random_words(-1, 8)}",
        f"{random_words(-2, 9)} {passage}",
    )
    result = near_duplicate_groups(documents(spark, texts), threshold=0.85)
    assert_rows_equal(result.filter("NOT kept"), [(5000, 109, 100, False)])


def test_null_ids_duplicate_rows_and_column_name_collisions(spark):
    text = random_words(0, 80)
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (7, text + " more"),
        (8, None),
        (9, None),
    ]
    schema = "doc_id int, text string, key int, kept int, node int"
    deduplicated_df = drop_near_duplicates(
        create_small_dataframe(spark, [(*row, 1, 2, 3) for row in rows], schema)
    )
    assert_rows_equal(deduplicated_df, [(*rows[i], 1, 2, 3) for i in (0, 1, 4, 5)])


def test_keeps_group_representative_that_shares_its_id_with_a_duplicate(spark):
    first = random_words(0, 80)
    second = random_words(1, 80)
    rows = [
        (1, first),
        (5, first),
        (5, second),
        (9, second),
        (None, first),
        (None, first),
    ]
    deduplicated_df = drop_near_duplicates(
        create_small_dataframe(spark, rows, "doc_id long, text string")
    )
    assert_rows_equal(deduplicated_df, [*rows[:3], (None, first)])


@pytest.mark.usefixtures("as_on_a_cluster")
def test_plan_avoids_sort_and_uses_skew_join_for_hot_id(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    schema = "doc_id long, text string, source string"
    rows = [(i, random_words(i, 12), "") for i in range(50)]
    plan = get_final_plan(
        drop_near_duplicates(
            create_small_dataframe(spark, [*rows, (50, *rows[0][1:])], schema)
        )
    )
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Aggregate" not in plan

    skewed_rows = [(*rows[7][:2], random_words(i, 3)) for i in range(9000)]
    deduplicated_df = drop_near_duplicates(
        create_small_dataframe(spark, rows + skewed_rows, schema).repartition(8)
    )
    assert get_final_plan(deduplicated_df).count("ShuffledHashJoin(skew=true)") == 2
    assert_rows_equal(deduplicated_df.drop("source"), [row[:2] for row in rows])


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_stored_documents_match_reference(spark, market_dir):
    expected = reference_duplicate_groups(
        [row["text"] for row in read_stored_rows("documents")], 85
    )
    assert_rows_equal(queries.near_duplicate_groups(spark, market_dir), expected)
