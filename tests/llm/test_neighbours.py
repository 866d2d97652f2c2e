"""Test graph-based approximate nearest neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from shelfspark.llm import queries
from shelfspark.llm.neighbours import build_index, search_index
from shelfspark.llm.pruned_graph import beam_search, build_graph, robust_prune
from shelfspark.llm.vectors import l2_normalize
from tests.llm.corpus import pairwise_cosine_similarity, embeddings


def recall_at_5(results: list, vectors: np.ndarray, query_ids: range) -> float:
    """Check scores and ranking, then return the fraction of true top-5 neighbours retrieved."""
    exact_scores = pairwise_cosine_similarity(vectors)
    np.fill_diagonal(exact_scores, -2)
    hits = 0
    for query_id in query_ids:
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(
            abs(row.score - exact_scores[query_id, row.vec_id]) < 1e-12
            for row in neighbours
        )
        hits += len(
            {
                row.vec_id
                for row in neighbours
                if row.score > np.sort(exact_scores[query_id])[-5] - 1e-12
            }
        )
    return hits / (5 * len(query_ids))


def test_pruning_keeps_edges_in_different_directions():
    angles = np.radians([0, 10, 12, 14, -30])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    neighbours = robust_prune(
        points, np.array([0]), np.array([[3, 1, 0, 2, 4, 1]]), 3, alpha=1.2
    )
    assert neighbours.tolist() == [[1, 4, 0]]


def test_beam_search_expands_few_nodes():
    points = l2_normalize(np.random.default_rng(0).normal(size=(3000, 8))).astype(
        np.float32
    )
    graph = build_graph(points, degree=16, beam_width=32, alpha=1.2)
    beam, expanded = beam_search(points, graph, points[-100:], width=16)
    assert all(2900 + i in candidates for i, candidates in enumerate(beam))
    assert expanded.shape[1] < 40


def test_recall_with_exact_and_near_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 48))
    vectors[1::6] = vectors[1]
    vectors[2::6] = vectors[2] + 0.05 * rng.normal(size=(500, 48))
    embeddings_df = embeddings(spark, list(enumerate(vectors)))
    index_df = build_index(embeddings_df, shard_size=1000)
    assert sorted(i for row in index_df.collect() for i in row.vec_ids) == list(
        range(3000)
    )
    results = search_index(
        index_df, embeddings_df.filter("vec_id % 25 = 0"), block_size=50
    ).collect()
    assert recall_at_5(results, vectors, range(0, 3000, 25)) >= 0.97
    assert sorted(row.vec_id for row in results if row.query_id == 25) == [
        1,
        7,
        13,
        19,
        31,
    ]


def test_recall_on_sample(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    results = queries.nearest_neighbours(spark, sample_dir).collect()
    assert recall_at_5(results, vectors, range(0, len(vectors), 50)) >= 0.97


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1, 0]),
        (2, [1e300, 1e300]),
        (2, [1e300, 1e300]),
        (3, [2]),
        (4, None),
        (5, [0, 0]),
    ]
    rows += [
        (6, [1, None]),
        (7, [1, np.nan]),
        (8, [np.inf, 1]),
        (9, []),
        (None, [1, 0]),
    ]
    embeddings_df = embeddings(spark, rows, pa.float64())
    index_df = build_index(embeddings_df)
    cos_45 = pytest.approx(0.5**0.5)
    assert sorted(map(tuple, search_index(index_df, embeddings_df).collect())) == [
        (1, 1, 3, 1.0),
        (1, 2, 2, cos_45),
        (2, 1, 1, cos_45),
        (2, 2, 3, cos_45),
        (3, 1, 1, 1.0),
        (3, 2, 2, cos_45),
    ]
    empty_df = embeddings(spark, [], pa.float64())
    assert search_index(index_df, empty_df).collect() == []
    assert search_index(build_index(empty_df), embeddings_df).collect() == []
