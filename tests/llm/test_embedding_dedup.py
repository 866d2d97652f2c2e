"""Test cover trees and embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from shelfspark.llm.cover_tree import CoverTree
from shelfspark.llm.embedding_dedup import (
    Cells,
    find_embedding_duplicates,
    find_similar_pairs,
    group_identical_vectors,
)
from shelfspark.llm.vectors import chord_distance
from tests.llm.corpus import (
    pairwise_cosine_similarity,
    embeddings,
    find_component_roots,
)


def make_clustered_vectors(n_vectors: int, dim: int) -> np.ndarray:
    """Generate clusters of varying spread, with exact duplicates. One holds a third of the rows."""
    rng = np.random.default_rng(dim)
    cluster_ids = np.where(
        np.arange(n_vectors) % 3 == 0, 3, rng.integers(0, 40, n_vectors)
    )
    noise = rng.normal(size=(n_vectors, dim)) * (cluster_ids[:, None] / 60)
    return (rng.normal(size=(40, dim))[cluster_ids] + noise).astype(np.float32)


@pytest.mark.parametrize(
    "width, threshold", [(2, 0.9999), (3, 0.95), (32, 0.95), (32, 0.3)]
)
def test_traversal_yields_each_similar_pair_once(width, threshold):
    vectors = make_clustered_vectors(900, width).astype(float)
    left = CoverTree(vectors[:500], threshold)
    right = CoverTree(vectors[500:], threshold)
    pair_counts = np.zeros((500, 400), int)
    for ranges in left.close_ranges(right):
        for l_start, l_stop, r_start, r_stop in zip(*ranges):
            pair_counts[
                np.ix_(left.order[l_start:l_stop], right.order[r_start:r_stop])
            ] += 1
    assert (
        pair_counts == (pairwise_cosine_similarity(vectors)[:500, 500:] >= threshold)
    ).all()


def test_levels_are_nested_and_radii_halve():
    levels = CoverTree(make_clustered_vectors(900, 8).astype(float), 0.95).levels
    for parent_level, child_level in pairwise(levels):
        assert set(parent_level.bounds) <= set(child_level.bounds)
    for height, level in enumerate(reversed(levels[1:-1])):
        assert level.radii.max() <= chord_distance(0.95) / 4 * 2**height + 1e-9


def test_dense_cluster_yields_single_node_pair():
    tree = CoverTree(1 + 0.01 * np.random.default_rng(0).normal(size=(2000, 16)), 0.95)
    assert [np.concatenate(ranges).tolist() for ranges in tree.close_ranges(tree)] == [
        [0, 2000] * 2
    ]


@pytest.mark.parametrize("width", [4, 32])
def test_pairs_and_components_match_brute_force_across_shards(spark, width):
    vectors = make_clustered_vectors(900, width)
    adjacency = (pairwise_cosine_similarity(vectors) >= 0.95) & ~np.eye(900, dtype=bool)
    roots = find_component_roots(range(900), np.argwhere(adjacency).tolist())
    df = embeddings(spark, list(enumerate(vectors)))
    actual = find_embedding_duplicates(df, shard_size=120).collect()
    assert sorted(actual) == [
        (i, adjacency[i].sum(), roots[i], roots[i] == i) for i in range(900)
    ]

    unique_ids = set(np.unique(vectors, axis=0, return_index=True)[1])
    pairs = [
        (a, b)
        for a, b in np.argwhere(np.triu(adjacency))
        if a in unique_ids and b in unique_ids
    ]
    assert sorted(find_similar_pairs(df, shard_size=120).collect()) == pairs


def test_large_dense_cluster_skips_cross_shard_comparisons(spark):
    vectors = 1 + 0.03 * np.random.default_rng(0).normal(size=(3000, 16))
    vector_groups = group_identical_vectors(embeddings(spark, list(enumerate(vectors))))
    cells = Cells(vector_groups, 0.95, shard_size=50, max_cells=100)
    assert cells.tiles(within_cores=False).count().isEmpty()
    assert sorted(cells.core_links().collect()) == [
        (node, 2999, 0) for node in range(3000)
    ]


def test_handles_invalid_vectors_and_null_or_duplicate_ids(spark):
    invalid_vectors = [None, [0, 0], [1, None], [1, np.nan], [np.inf, 1], []]
    rows = [
        (1, [1, 0]),
        (2, [3]),
        (3, [1, -0.0]),
        (3, [1, -0.0]),
        (4, [0, 1]),
        (None, [1, 0]),
    ]
    rows += list(enumerate(invalid_vectors * 2, 10))
    expected = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (3, 2, 1, False)]
    expected += [(i, 0, i, True) for i in (4, None, *range(10, 22))]
    assert Counter(
        find_embedding_duplicates(embeddings(spark, rows)).collect()
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).collect() == []
