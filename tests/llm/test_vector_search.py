"""Tests for approximate nearest-neighbour search, validated against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexitally.llm.tasks.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from lexitally.llm.vector_search import (
    IndexSettings,
    PruningParams,
    VectorIndex,
    embedding_neighbours,
    find_nearest_neighbours,
)
from tests.llm.support import read_stored_rows, with_clashing_columns
from tests.support.compare import assert_rows_equal, to_sorted_rows, create_df


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, "vec_id bigint, embedding array<float>", *rows)
    )


def make_clustered_points(n_points):
    """Generate points in 40 clusters, with about a third of them in the first cluster."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 12))[np.maximum(rng.integers(-20, 40, n_points), 0)]
    return (
        (centres + 0.3 * rng.normal(size=centres.shape))
        .astype(np.float32)
        .astype(np.float64)
    )


def validate_and_compute_recall(result, points, query_ids):
    """Validate all scores, ranks and row counts, then return recall@10."""
    result_rows, hits = to_sorted_rows(result), 0
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        ground_truth = [
            n for n in np.argsort(distances, kind="stable") if n != query_id
        ][:10]
        ranks, ids, scores = zip(
            *(row[1:] for row in result_rows if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, 11)) and query_id not in ids
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12, abs=0)
        assert sorted(set(zip(scores, ids, strict=True))) == list(
            zip(scores, ids, strict=True)
        )
        hits += len(set(ids) & set(ground_truth))
    assert len(result_rows) == 10 * len(query_ids)
    return hits / len(result_rows)


def test_posting_lists_are_balanced_for_skewed_data():
    points = make_clustered_points(6000)
    sizes = np.bincount(
        squared_distances(points, fit_balanced_centroids(points, 60, 0)).argmin(axis=1)
    )
    assert sizes.max() < 3 * 100


def test_graph_search_finds_nearest_centroids():
    centroids, points = np.split(make_clustered_points(1500), [1000])
    nearest_ids, _ = CentroidGraph(centroids).search(points, 16)
    assert (
        np.mean(
            nearest_ids[:, 0] == squared_distances(points, centroids).argmin(axis=1)
        )
        > 0.97
    )


def test_recall_is_high_while_most_posting_lists_are_pruned(spark):
    points = make_clustered_points(6000)
    points[::3] = points[0]
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    index = VectorIndex(vectors, 12, 10, IndexSettings(list_size=40, cell_size=32))
    pruning = index.tune()
    assert (
        validate_and_compute_recall(
            index.search(queries, pruning), points, range(0, 6000, 50)
        )
        >= 0.95
    )
    assert index.probes(queries, pruning).count() < 0.25 * 120 * 100
    assert index.postings.count() > index.postings.filter("own").count() == 4000 + 11
    # Even the most aggressive pruning returns all 10 neighbour rows for each query.
    assert (
        validate_and_compute_recall(
            index.search(queries, PruningParams(1, 1.0)), points, range(0, 6000, 50)
        )
        > 0
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (3, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [4.0, 5.0]),
        (1, [9.0, 9.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = make_vectors_df(spark, rows)
    result = find_nearest_neighbours(
        vectors, vectors.filter(~F.col("vec_id").between(1, 3))
    )
    assert_rows_equal(result, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, 5.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_fewer_than_two_vectors_returns_empty_result(spark, rows):
    result = find_nearest_neighbours(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows)
    )
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"] and result.isEmpty()
    )


def test_recall_on_stored_embeddings(spark, larger_dir):
    rows = sorted(read_stored_rows(larger_dir, "embeddings", "vec_id", "embedding"))
    points = np.array([vector for _, vector in rows])
    query_ids = range(0, len(rows), 100)
    assert (
        validate_and_compute_recall(
            embedding_neighbours(spark, larger_dir), points, query_ids
        )
        >= 0.9
    )
