"""Approximate nearest neighbour search by cosine similarity, using a k-means tree with leaves stored in a table.

Only the tree's centroids and a bounded number of calibration queries are broadcast. Leaves are laid out contiguously
and partitioned into equal-sized cells, so a large leaf spans many cells and small siblings share one. Query blocks are
joined to the cells they probe, so neither side has to fit on a single machine.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from hireloom.functions.values import large_array_literal
from hireloom.llm.arrays import expand_ranges, run_start_mask, find_runs
from hireloom.llm.kmeans_tree import KMeansTree
from hireloom.llm.sampling import bounded_sample
from hireloom.llm.sharing import broadcast_with_code
from hireloom.llm.texts import iter_chunks
from hireloom.scratch import stage, stage_with_metric
from hireloom.session import get_shuffle_partitions

TARGET_RECALL = 0.95
SAMPLE_VALUES = 4_000_000
CALIBRATION_QUERIES = 512

_VALUES_PER_BLOCK = 1 << 16
_MAX_BLOCK_ROWS = 1024
_BLOCKS_PER_CELL = 32
_MATCHES_PER_MERGE = 500_000
# Exceeds the rounding error of the matrix product, which is only used to select candidates for exact scoring.
_ROUNDING_TOLERANCE = 1e-9
_ROWS_SCHEMA = "array<struct<id:bigint, vector:array<double>>>"
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"

log = logging.getLogger(__name__)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by cosine similarity, calibrated to ``target_recall``.

    Both inputs need ``vec_id`` and ``embedding`` columns; others are ignored. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact cosine similarity as ``score``. Ties go to the smaller id, and self-matches are excluded.

    Rows are dropped if the id is null or the vector is null, all zeros or has non-finite values. Shorter vectors are
    zero-padded. Rows with the same id are treated as one item and scored by their closest vector.
    """
    index = VectorIndex.build(vectors)
    return index.search(queries, k, index.calibrate(queries, k, target_recall))


@dataclass(frozen=True)
class IndexLayout:
    """A k-means tree with the row count and start offset of each non-empty leaf."""

    tree: KMeansTree
    sizes: dict[int, int]
    firsts: dict[int, int]
    cell_rows: int

    def leaves(self, query: np.ndarray) -> Iterator[int]:
        return filter(self.sizes.get, self.tree.best_bin_first(query))

    def cells(self, leaf: int) -> range:
        offset = self.firsts[leaf]
        return range(
            offset // self.cell_rows,
            (offset + self.sizes[leaf] - 1) // self.cell_rows + 1,
        )


@dataclass(frozen=True)
class VectorIndex:
    """A distributed index: a table of ``cells`` holding leaf ``shards``, plus a broadcast :class:`IndexLayout`."""

    cells: DataFrame
    layout: Broadcast
    dimensions: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        branching: int = 16,
        leaf_size: int = 128,
        sample_values: int = SAMPLE_VALUES,
    ) -> "VectorIndex":
        """Fit the tree on a sample of at most ``sample_values`` total vector components, then index every vector."""
        valid_df, dimensions = stage_with_metric(
            _filter_valid_vectors(vectors),
            "vectors",
            coalesce(F.max(F.size("vector")), lit(1)),
        )
        _, sample = _sample_vectors(
            valid_df, max(1, sample_values // dimensions), dimensions
        )
        tree = KMeansTree.fit(
            _normalize_rows(sample).astype(np.float32), branching, leaf_size
        )
        spark = vectors.sparkSession
        assign = partial(
            _assign_leaves, tree=broadcast_with_code(spark, tree), dimensions=dimensions
        )
        assigned_df = valid_df.mapInArrow(
            assign, "id bigint, vector array<double>, leaf int"
        )
        sizes = dict(sorted(assigned_df.groupBy("leaf").count().collect()))
        offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0), strict=False))
        cell_rows = min(
            _BLOCKS_PER_CELL * _rows_per_block(dimensions),
            sum(sizes.values()) // get_shuffle_partitions(spark) + 1,
        )

        def lookup_by_leaf(values: dict[int, int]) -> Column:
            dense_values = [
                values.get(leaf, 1) for leaf in range(max(values, default=0) + 1)
            ]
            return large_array_literal(dense_values, "array<bigint>")[col("leaf")]

        position = col("place")
        positioned_df = assigned_df.withColumn(
            "place",
            lookup_by_leaf(offsets)
            + pmod(xxhash64("id", "vector"), lookup_by_leaf(sizes)),
        )
        cells = (
            positioned_df.withColumn("cell", floor(position / cell_rows))
            .repartition("cell")
            .groupBy("cell", "leaf", floor(position / _rows_per_block(dimensions)))
            .agg(collect_list(struct("id", "vector")).alias("members"))
            .groupBy("cell")
            .agg(collect_list(struct("leaf", "members")).alias("shards"))
        )
        layout = broadcast_with_code(
            spark, IndexLayout(tree, sizes, offsets, cell_rows)
        )
        return cls(stage(cells, "index"), layout, dimensions)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float,
        sample_queries: int = CALIBRATION_QUERIES,
    ) -> int:
        """Return the minimum number of leaves to probe for recall@k to reach ``target_recall`` on a query sample.

        Ground truth comes from a brute-force comparison of the sample against every indexed vector.
        """
        ids, sample = _sample_vectors(
            _filter_valid_vectors(queries), sample_queries, self.dimensions
        )
        scan = partial(
            _scan_cells,
            queries=broadcast_with_code(self.cells.sparkSession, (ids, sample)),
            k=k,
        )
        true_leaves = defaultdict(list)
        for row in _top_k_per_query(
            self.cells.mapInArrow(scan, f"{_MATCHES_SCHEMA}, leaf bigint"), k
        ).collect():
            true_leaves[row.query_id].append(row.leaf)

        layout = self.layout.value
        hits_by_rank = np.zeros(len(layout.sizes) + 2)
        for query_id, query in zip(ids, sample[:, : self.dimensions], strict=True):
            leaf_ranks = {
                leaf: rank for rank, leaf in enumerate(layout.leaves(query), 1)
            }
            np.add.at(
                hits_by_rank, [leaf_ranks[leaf] for leaf in true_leaves[query_id]], 1
            )
        recall = (
            hits_by_rank.cumsum() / hits_by_rank.sum()
            if hits_by_rank.any()
            else np.ones(2)
        )
        visits = 1
        while recall[visits] < min(target_recall, 1):
            visits += 1
        log.info(
            "visiting %d of %d leaves gives a recall of %.3f",
            visits,
            len(layout.sizes),
            recall[visits],
        )
        return visits

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return each query's top ``k`` from its first ``visits`` leaves, probing more if candidates are too few."""
        queries = _filter_valid_vectors(queries)
        blocks = queries.repartition(
            max(1, -(-queries.count() // _rows_per_block(self.dimensions))), "id"
        )
        plan = partial(
            _plan_probes,
            layout=self.layout,
            dimensions=self.dimensions,
            visits=visits,
            k=k,
        )
        probes = blocks.mapInArrow(
            plan, f"cell bigint, visitors {_ROWS_SCHEMA}, routes map<int, array<int>>"
        )
        joined_df = probes.join(self.cells.hint("merge"), "cell")
        matches = joined_df.mapInArrow(partial(_search_cells, k=k), _MATCHES_SCHEMA)
        max_scores = (
            matches.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        return _top_k_per_query(max_scores, k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    ).toDF("id", "vector")
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _sample_vectors(
    df: DataFrame, size: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    sample = bounded_sample(df, "id", size, population=df.count()).toArrow()
    return sample["id"].to_numpy(), _to_scaled_matrix(
        sample["vector"].combine_chunks(), dimensions
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _rows_per_block(dimensions: int) -> int:
    return max(1, min(_MAX_BLOCK_ROWS, _VALUES_PER_BLOCK // dimensions))


def _to_scaled_matrix(vectors: pa.ListArray, dimensions: int = 1) -> np.ndarray:
    """Stack vectors as rows, each scaled by a power of two to preserve cosines and avoid overflow when squared."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _unpack(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = rows.values.flatten()
    return ids.to_numpy(), _to_scaled_matrix(vectors)


def _assign_leaves(
    batches: Iterator[pa.RecordBatch], tree: Broadcast, dimensions: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "leaf",
            pa.array(
                tree.value.leaves_of(_to_scaled_matrix(batch["vector"], dimensions))
            ),
        )


def _plan_probes(
    batches: Iterator[pa.RecordBatch],
    layout: Broadcast,
    dimensions: int,
    visits: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query block and cell, with the queries probing that cell and their indices by leaf."""
    block_rows = _rows_per_block(dimensions)
    route_type = pa.map_(pa.int32(), pa.list_(pa.int32()))
    for block in (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, len(batch), block_rows)
    ):
        queries_by_leaf, leaves_by_cell = defaultdict(list), defaultdict(list)
        for row, query in enumerate(
            _to_scaled_matrix(block["vector"], dimensions)[:, :dimensions]
        ):
            n_candidates = 0
            for rank, leaf in enumerate(layout.value.leaves(query), 1):
                queries_by_leaf[leaf].append(row)
                n_candidates += layout.value.sizes[leaf]
                if rank >= visits and n_candidates > k:
                    break
        for leaf in queries_by_leaf:
            for cell in layout.value.cells(leaf):
                leaves_by_cell[cell].append(leaf)
        for cell, leaves in leaves_by_cell.items():
            rows = np.unique(np.concatenate([queries_by_leaf[leaf] for leaf in leaves]))
            cell_queries = pa.ListArray.from_arrays(
                [0, len(rows)], block.take(rows).to_struct_array()
            )
            routes = [
                (leaf, np.searchsorted(rows, queries_by_leaf[leaf]).tolist())
                for leaf in leaves
            ]
            yield pa.record_batch(
                {
                    "cell": [cell],
                    "visitors": cell_queries,
                    "routes": pa.array([routes], route_type),
                }
            )


def _scan_cells(
    batches: Iterator[pa.RecordBatch], queries: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    def iter_matches() -> Iterator[list[np.ndarray]]:
        for shard in (
            shard for batch in batches for shard in batch["shards"].flatten()
        ):
            top_k = _top_k_by_cosine(*queries.value, *_unpack(shard["members"]), k)
            yield [*top_k, np.full(len(top_k[0]), shard["leaf"].as_py())]

    return _merged(iter_matches(), ["query_id", "vec_id", "score", "leaf"], k)


def _search_cells(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    def iter_matches() -> Iterator[list[np.ndarray]]:
        for probe in (probe for batch in batches for probe in batch.to_struct_array()):
            (ids, queries), routes = _unpack(probe["visitors"]), dict(
                probe["routes"].as_py()
            )
            for shard in probe["shards"].values:
                if rows := routes.get(shard["leaf"].as_py()):
                    yield _top_k_by_cosine(
                        ids[rows], queries[rows], *_unpack(shard["members"]), k
                    )

    return _merged(iter_matches(), ["query_id", "vec_id", "score"], k)


def _merged(
    matches: Iterator[list[np.ndarray]], names: list[str], k: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(
        matches, _MATCHES_PER_MERGE, lambda columns: len(columns[0]) + 32
    ):
        yield pa.record_batch(
            _select_top_k(
                [np.concatenate(column) for column in zip(*chunk, strict=True)], k
            ),
            names,
        )


def _top_k_by_cosine(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> list:
    """Return query id, vector id and cosine similarity columns for each query's ``k`` nearest ``vectors``."""
    query_norms = np.linalg.norm(queries, axis=1)
    norms = np.linalg.norm(vectors, axis=1)
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    approx_scores = queries @ vectors.T / query_norms[:, None] / norms
    non_self_mask = query_ids[:, None] != ids
    approx_scores[~non_self_mask] = -np.inf
    n_candidates = min(len(ids), k + len(ids) - len(set(ids.tolist())))
    rows, columns = np.nonzero(
        non_self_mask
        & (
            approx_scores
            >= np.partition(approx_scores, -n_candidates)[:, [-n_candidates]]
            - _ROUNDING_TOLERANCE
        )
    )
    chunks = np.array_split(
        np.arange(len(rows)), len(rows) * width // _VALUES_PER_BLOCK + 1
    )
    dot_products = np.concatenate(
        [
            (queries[rows[chunk]] * vectors[columns[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )
    return _select_top_k(
        [
            query_ids[rows],
            ids[columns],
            dot_products / (query_norms[rows] * norms[columns]),
        ],
        k,
    )


def _select_top_k(matches: list[np.ndarray], k: int) -> list[np.ndarray]:
    query_id, vec_id, score, *_ = matches
    order = np.lexsort((-score, vec_id, query_id))
    order = order[run_start_mask(query_id[order]) | run_start_mask(vec_id[order])]
    order = order[np.lexsort((-score[order], query_id[order]))]
    starts, sizes = find_runs(run_start_mask(query_id[order]))
    return [
        column[order[expand_ranges(starts, np.minimum(sizes, k))]] for column in matches
    ]
