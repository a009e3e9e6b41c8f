"""Tests for the k-means tree and its nearest-neighbour search, checked against brute force."""

import numpy as np
import pytest

from hireloom.llm.kmeans_tree import KMeansTree
from hireloom.llm.neighbours import VectorIndex, nearest_neighbours
from tests.comparison import collect_sorted_rows
from tests.llm.samples import with_clashing_columns


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_traversal_starts_at_query_leaf_and_visits_each_leaf_once():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(500, 8)))
    tree = KMeansTree.fit(vectors, branching=4, leaf_size=10)
    leaves = tree.leaves_of(vectors)
    assert np.bincount(leaves).max() <= 10
    for vector, leaf in zip(vectors[:20], leaves, strict=False):
        order = list(tree.best_bin_first(vector))
        assert order[0] == leaf and sorted(order) == sorted(set(leaves))


def test_recall_generalizes_beyond_calibration_sample(spark, as_on_large_data):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=4000)] + 0.6 * rng.normal(
        size=(4000, 16)
    )
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    index = VectorIndex.build(
        embeddings_df, branching=8, leaf_size=20, sample_values=16 * 1500
    )
    num_probes = index.calibrate(queries_df, 5, 0.95, sample_queries=100)
    actual = collect_sorted_rows(index.search(queries_df, 5, num_probes))

    similarities = l2_normalize(vectors) @ l2_normalize(vectors).T
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 4000, 10)
        for vec_id in np.argsort(-similarities[query_id])[1:6]
    }
    leaf_sizes = index.layout.value.sizes
    assert sum(leaf_sizes.values()) == 4000 and num_probes < len(leaf_sizes) / 3
    assert len(actual) == len(ground_truth)
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.9 * len(ground_truth)
    assert [score for *_, score in actual] == pytest.approx(
        [similarities[row[0], row[2]] for row in actual], abs=1e-14
    )


def test_breaks_ties_among_duplicate_vectors_by_lowest_id(spark):
    rng = np.random.default_rng(2)
    duplicate = rng.normal(size=7).tolist()
    embeddings_df = make_embeddings_df(
        spark,
        (
            (n, rng.normal(size=7).tolist() if n % 4 == 1 else duplicate)
            for n in range(4000)
        ),
    )
    result = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id in (2, 3000)"), k=3
    )
    assert collect_sorted_rows(result, "query_id", "rank", "vec_id") == [
        *[(2, 1, 0), (2, 2, 3), (2, 3, 4)],
        *[(3000, 1, 0), (3000, 2, 2), (3000, 3, 3)],
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        (1, [3.0, 4.0]),
        (2, [1e300]),
        (3, [0.0, 1e-300]),
        (3, [0.0, 1e-300]),
        (3, [-1.0, 0.0]),
        (None, [3.0, 4.0]),
    ]
    embeddings_df = with_clashing_columns(
        make_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    )
    result = collect_sorted_rows(nearest_neighbours(embeddings_df, embeddings_df))
    assert [
        (query_id, vec_id, round(score, 12)) for query_id, _, vec_id, score in result
    ] == [
        *[(1, 3, 0.8), (1, 2, 0.6)],
        *[(2, 1, 0.6), (2, 3, 0.0)],
        *[(3, 1, 0.8), (3, 2, 0.0)],
    ]
    assert nearest_neighbours(embeddings_df.limit(0), embeddings_df).collect() == []
