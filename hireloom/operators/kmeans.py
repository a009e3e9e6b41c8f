"""Lloyd's k-means on sparse vectors, run to convergence.

MLlib's k-means does not accept initial centroids through the DataFrame API, may leave clusters empty, and depends on
input partitioning. Its initialization also favours outliers, which yields one large peer group and a few tiny ones.
As in MLlib, vectors stay distributed and only the centroids are collected.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    count_if,
    desc,
    posexplode,
    sqrt,
    transform,
    when,
)

from hireloom.functions.values import large_array_literal

MAX_ITERATIONS = 1000
SEED_CANDIDATES_PER_CLUSTER = 8

# Squared distances are computed as differences of sums, so values below this threshold are rounding error.
_EPSILON = 1e-14


def k_means(
    vectors: DataFrame, dimensions: int, num_clusters: int, weight: str
) -> DataFrame:
    """Add each row's nearest ``cluster`` and the Euclidean ``distance`` to its centroid.

    ``vectors`` must be checkpointed and have ``entries``, an array of ``(slot, value)`` sorted by slot. The result has
    ``num_clusters`` non-empty clusters, or one per distinct vector if that is fewer. ``weight`` only affects
    initialization.
    """
    centroids = _init_centroids(vectors, dimensions, num_clusters, weight)
    for _ in range(MAX_ITERATIONS):
        assignments = _assign_clusters(vectors, centroids)
        new_centroids, sizes = _cluster_means(assignments, centroids.shape)
        if not sizes.all():
            farthest = assignments.orderBy(desc("distance"), "entries").first()
            new_centroids[sizes == 0] = _to_dense_vector(farthest.entries, dimensions)
        elif np.array_equal(new_centroids, centroids):
            return assignments
        centroids = new_centroids
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} iterations")


def _to_dense_vector(entries: list[Row], dimensions: int) -> np.ndarray:
    vector = np.zeros(dimensions)
    vector[[entry.slot for entry in entries]] = [entry.value for entry in entries]
    return vector


def _init_centroids(
    vectors: DataFrame, dimensions: int, num_clusters: int, weight: str
) -> np.ndarray:
    """Pick centroids by farthest-first traversal of the top distinct vectors by weight, starting from the highest."""
    distinct = vectors.groupBy("entries").agg(F.sum(weight).alias("weight"))
    top_rows = distinct.orderBy(desc("weight"), "entries").take(
        num_clusters * SEED_CANDIDATES_PER_CLUSTER
    )
    candidates = np.array(
        [_to_dense_vector(row.entries, dimensions) for row in top_rows]
    ).reshape(len(top_rows), dimensions)
    seed_indices = []
    min_distances = np.full(len(candidates), np.inf)
    for _ in range(min(num_clusters, len(candidates))):
        seed_indices.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances,
            np.linalg.norm(candidates - candidates[seed_indices[-1]], axis=1),
        )
    return candidates[seed_indices]


def _assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroid_structs = [
        {"at": centroid.tolist(), "norm": centroid @ centroid} for centroid in centroids
    ]

    def squared_distance(centroid: Column) -> Column:
        terms = transform(
            "entries",
            lambda entry: entry.value * (entry.value - 2 * centroid["at"][entry.slot]),
        )
        return aggregate(terms, centroid.norm, lambda total, term: total + term)

    centroid_array = large_array_literal(
        centroid_structs, "array<struct<at:array<double>,norm:double>>"
    )
    min_squared_distance = array_min("to_each")
    return vectors.withColumn(
        "to_each", transform(centroid_array, squared_distance)
    ).select(
        *vectors.columns,
        (array_position("to_each", min_squared_distance) - 1).alias("cluster"),
        when(min_squared_distance > _EPSILON, sqrt(min_squared_distance))
        .otherwise(0.0)
        .alias("distance"),
    )


def _cluster_means(
    assignments: DataFrame, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's mean vector and size. Decimal sums make the result independent of task completion order."""
    entries = assignments.select(
        "cluster", posexplode("entries").alias("place", "entry")
    )
    totals = entries.groupBy("cluster", "entry.slot").agg(
        F.sum(col("entry.value").cast("decimal(28,20)")).cast("double"),
        count_if(col("place") == 0),
    )
    sums, sizes = np.zeros(shape), np.zeros(shape[0])
    for cluster, slot, total, member_count in totals.collect():
        sums[cluster, slot] = total
        sizes[cluster] += member_count
    return sums / np.maximum(sizes, 1)[:, None], sizes
