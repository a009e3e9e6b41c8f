"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from hireloom.operators.skew import Groups, join_groups, join_skewed, summarise_groups
from hireloom.scratch import stage, stage_with_count

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute the connected components of an undirected graph, given as edges with columns ``a`` and ``b``.

    Returns ``(node, component)`` for every node that has a neighbour; ``component`` is an arbitrary member node.
    While the graph is large, each node is contracted into the neighbour with the smallest hash, which shrinks even a
    long path by a constant factor. Once at most ``edges_per_task`` edges remain, union-find runs in a single task.
    """
    contractions = []
    edges, edge_count = stage_with_count(_to_simple_graph(edges), "edges")
    while edge_count > edges_per_task:
        leaders = _choose_leaders(edges, seed=len(contractions))
        contractions.append(leaders.summaries.select("node", "leader"))
        for endpoint in ("a", "b"):
            joined = join_groups(
                edges, leaders.keyed_as(endpoint), spread_by=["a", "b"]
            )
            edges = joined.withColumn(endpoint, col("leader")).select("a", "b")
        edges, edge_count = stage_with_count(_to_simple_graph(edges), "edges")

    labels = (
        edges.coalesce(1)
        .mapInArrow(_union_find, edges.schema)
        .toDF("node", "component")
    )
    for contraction in reversed(contractions):
        labelled = join_skewed(
            contraction,
            labels.toDF("leader", "component"),
            ["leader"],
            ["node"],
            "left",
        )
        labels = labelled.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return stage(labels, "components")


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> Groups:
    """Choose each node's leader: the node with the smallest hash among itself and its neighbours."""
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked_endpoints).alias("offer")
    )
    return summarise_groups(
        candidates, ["node"], F.min("offer").getField("node").alias("leader")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            parent[find_root(a)] = find_root(b)
    if parent:
        nodes = list(parent)
        yield pa.record_batch(
            [nodes, [find_root(node) for node in nodes]], schema=schema
        )
