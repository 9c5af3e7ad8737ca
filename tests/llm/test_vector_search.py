"""Tests comparing approximate nearest neighbour search with a brute-force baseline."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    cosine_to_euclidean,
    l2_normalize,
)
from tallyhouse.llm.vector_index import IndexOptions, build_index
from tallyhouse.llm.vector_search import search
from tests.llm.brute_force import top_k_by_inner_product
from tests.llm.corpus import read_sample_rows, table, with_conflicting_columns
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(30, 16))[rng.integers(30, size=count)]
    return (centres + spread * rng.normal(size=centres.shape)).astype(np.float32)


def collect_ranked_results(results_df) -> dict[int, list]:
    results = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(results_df.collect()):
        results[query_id].append((vec_id, pytest.approx(score, rel=1e-12)))
        assert rank == len(results[query_id])
    return results


def recall(actual: dict, exact: dict) -> float:
    assert {query: len(actual[query]) for query in actual} == {
        q: len(exact[q]) for q in exact
    }
    return np.mean([pair in actual[query] for query in exact for pair in exact[query]])


def test_posting_lists_are_balanced_and_only_boundary_points_are_replicated():
    points = l2_normalize(make_clustered_vectors(6000, spread=0.8))
    graph = CentroidGraph(fit_balanced_centroids(points, 150))
    distances = cosine_to_euclidean(points @ graph.centroids.T)
    list_ids, counts = graph.assign(points, replicas=4, ratio=1.1)
    point_ids = np.repeat(np.arange(len(points)), counts)
    assert (
        np.mean(list_ids[counts.cumsum() - counts] == distances.argmin(axis=1)) > 0.99
    )
    assert (
        np.mean(
            distances[point_ids, list_ids] <= 1.1001 * distances.min(axis=1)[point_ids]
        )
        > 0.99
    )
    assert (
        set(counts) == {1, 2, 3, 4}
        and np.bincount(list_ids).max() < 3 * len(list_ids) / 150
    )


def test_graph_search_finds_posting_lists_within_distance_ratio():
    points = l2_normalize(make_clustered_vectors(3000, spread=0.8))
    graph = CentroidGraph(fit_balanced_centroids(points, 200))
    distances = cosine_to_euclidean(points[:100] @ graph.centroids.T)
    expected = set(
        zip(*np.nonzero(distances <= 1.5 * distances.min(axis=1, keepdims=True)))
    )
    actual = set(zip(*graph.search(points[:100], at_least=4, ratio=1.5)[:2]))
    assert (
        len(actual & expected) > 0.97 * len(expected)
        and len(actual) < 0.2 * distances.size
    )


def test_recall_with_varying_norms_and_duplicate_vectors(spark, without_broadcasts):
    matrix = (
        make_clustered_vectors(3000, spread=1.5)
        * np.linspace(0.5, 2, 3000, dtype=np.float32)[:, None]
    )
    matrix[::3] = matrix[-1]
    vectors = dict(enumerate(matrix.tolist()))
    input_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    index = build_index(input_df, IndexOptions(list_size=12))
    queries = input_df.filter("vec_id % 4 = 0")
    exact = top_k_by_inner_product(vectors, range(0, 3000, 4), 10)
    assert index.postings.count() == index.home_sizes.sum() == 3000
    assert recall(collect_ranked_results(search(index, queries, 10)), exact) >= 0.9
    assert (
        collect_ranked_results(
            search(index, queries, 10, ratio=1e9, values_per_task=16 * 400)
        )
        == exact
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [None, [], [0, -0.0], [1, None], [math.nan, 1], [-math.inf, 1]]
    valid = [
        (1, [1, 0]),
        (1, [1, 0]),
        (4, [2, 1]),
        (3, [2]),
        (2, [-1, 0, 5]),
        (2, [9, 9]),
    ]
    input_df = table(
        spark, [*valid, (None, [1, 1]), *enumerate(invalid, 10)], VECTORS_SCHEMA
    )
    input_df = with_conflicting_columns(input_df)
    assert_same_rows(
        search(
            build_index(input_df), input_df.filter("vec_id = 1 OR vec_id >= 10"), k=5
        ),
        [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1.0)],
    )


def test_recall_on_sample_data(spark, sample):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(sample, "embeddings")
    }
    exact = top_k_by_inner_product(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        recall(collect_ranked_results(jobs.nearest_neighbours(spark, sample)), exact)
        >= 0.9
    )
