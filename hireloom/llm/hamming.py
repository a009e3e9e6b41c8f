"""Hamming distance self-join of 64-bit fingerprints using the generalized pigeonhole principle (Qin et al., ICDE 2018).

Split the bits into m parts and assign them thresholds of at least -1 that sum to ``distance - m + 1``. Any two
fingerprints within that distance are then within the threshold in at least one part. Each fingerprint is indexed
under all of its parts, but chooses its own probe thresholds to avoid the parts where its key is frequent. Correlated
bits are grouped into one part, so a fingerprint with a frequent key there still has selective keys in the others.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hireloom.llm.arrays import expand_ranges, run_start_mask, find_runs
from hireloom.operators.skew import join_groups, summarise_groups

ROWS_PER_BUCKET = 2048

_BITS = 64
_HISTOGRAM_BITS = 11
# A probe is a shuffled row, which costs about as much as verifying this many candidates.
_PROBE_COST = 32
_ROWS_PER_STEP = 1 << 19
_ENTRIES_SCHEMA = "part tinyint, key bigint, probe boolean, fingerprint bigint"


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8),
        axis=1,
        bitorder="little",
    )


def _to_signed(patterns: list[int]) -> np.ndarray:
    return np.array(patterns, np.uint64).view(np.int64)


def _flip_masks(bits: list[int], radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` of the given bits."""
    return _to_signed(
        [
            sum(1 << bit for bit in subset)
            for size in range(radius + 1)
            for subset in combinations(bits, size)
        ]
    )


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(comb(bits, size) for size in range(radius + 1))


def _split_into_strips(part: list[int]) -> list[np.ndarray]:
    """Split a part's bits into strips narrow enough for a full histogram."""
    return np.array_split(part, -(-len(part) // _HISTOGRAM_BITS))


def _compute_strip_values(bits: np.ndarray, strip: np.ndarray) -> np.ndarray:
    return bits[:, strip] @ (1 << np.arange(len(strip)))


def choose_part_count(n_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost part count for uniformly distributed fingerprints. Larger inputs need wider parts."""

    def estimate_cost(n_parts: int) -> float:
        width = _BITS // n_parts
        n_probes = sum(
            _hamming_ball_size(width, (distance - part) // n_parts)
            for part in range(n_parts)
        )
        return _PROBE_COST * (n_parts + n_probes) + n_probes * n_fingerprints / 2**width

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence_counts: np.ndarray, n_fingerprints: int, n_parts: int
) -> list[list[int]]:
    """Split the bits into equal-width parts, greedily adding the bit most correlated with the current part."""
    joint_probs = cooccurrence_counts / max(n_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-9
    squared_corr = (covariance / np.outer(stddev, stddev)) ** 2
    unassigned, groups = list(range(_BITS)), []
    for remaining_parts in range(n_parts, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining_parts):
            group.append(
                unassigned.pop(
                    squared_corr[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the per-part thresholds that minimize each fingerprint's total cost.

    ``costs[fingerprint, part, t + 1]`` is the cost of threshold t, for t from -1 to the distance. Counting from -1,
    the thresholds share a budget of ``distance + 1`` units, allocated across the parts by dynamic programming.
    """
    n_rows, n_parts, n_levels = costs.shape
    min_costs, choices = costs[:, 0], [np.tile(np.arange(n_levels), (n_rows, 1))]
    for part in range(1, n_parts):
        options = [
            min_costs[:, budget::-1] + costs[:, part, : budget + 1]
            for budget in range(n_levels)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    budget, thresholds = np.full(n_rows, n_levels - 1), np.empty(
        (n_rows, n_parts), np.int64
    )
    for part in reversed(range(n_parts)):
        allocated = choices[part][np.arange(n_rows), budget]
        thresholds[:, part] = allocated - 1
        budget -= allocated
    return thresholds


@dataclass(frozen=True)
class Partitioning:
    """Bit partitioning with per-strip tables of the fraction of fingerprints at each distance from each value."""

    parts: list[list[int]]
    nearby: list[list[np.ndarray]]
    fingerprints: int
    distance: int

    @classmethod
    def fit(cls, fingerprints: DataFrame, distance: int) -> "Partitioning":
        """Fit the partitioning in two passes over the fingerprints, collecting only fixed-size tables to the driver."""
        pair_counts = _aggregate_counts(
            fingerprints, _count_bit_pairs, (_BITS + 1) ** 2
        ).reshape(_BITS + 1, -1)
        total = int(pair_counts[-1, -1])
        parts = group_correlated_bits(
            pair_counts[:-1, :-1], total, choose_part_count(total, distance)
        )
        strips = [strip for part in parts for strip in _split_into_strips(part)]
        counts = _aggregate_counts(
            fingerprints,
            partial(_count_strip_values, strips),
            len(strips) << _HISTOGRAM_BITS,
        )
        histograms = iter(counts.reshape(len(strips), -1) / max(total, 1))
        tables = [
            [
                _tabulate_by_distance(next(histograms), len(strip), distance)
                for strip in _split_into_strips(part)
            ]
            for part in parts
        ]
        return cls(parts, tables, total, distance)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate probe plus verification cost per part and threshold, assuming a part's strips are independent."""
        bits = _unpack_bits(fingerprints)
        radii = range(self.distance + 1)
        costs = np.zeros((len(fingerprints), len(self.parts), self.distance + 2))
        for part_index, (part, tables) in enumerate(
            zip(self.parts, self.nearby, strict=True)
        ):
            probs, *remaining_probs = (
                table[_compute_strip_values(bits, strip)]
                for strip, table in zip(_split_into_strips(part), tables)
            )
            for strip_probs in remaining_probs:
                probs = np.stack(
                    [
                        (probs[:, r::-1] * strip_probs[:, : r + 1]).sum(axis=1)
                        for r in radii
                    ],
                    axis=1,
                )
            probe_counts = np.array(
                [_hamming_ball_size(len(part), radius) for radius in radii]
            )
            costs[:, part_index, 1:] = (
                _PROBE_COST * probe_counts + self.fingerprints * probs.cumsum(axis=1)
            )
        return costs


def _count_bit_pairs(bits: np.ndarray) -> np.ndarray:
    augmented_bits = np.column_stack([bits, np.ones(len(bits))])
    return augmented_bits.T @ augmented_bits


def _count_strip_values(strips: list[np.ndarray], bits: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.bincount(
                _compute_strip_values(bits, strip), minlength=1 << _HISTOGRAM_BITS
            )
            for strip in strips
        ]
    )


def _tabulate_by_distance(
    histogram: np.ndarray, width: int, distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    table = np.zeros((len(values), distance + 1))
    table[:, 0] = histogram[values]
    for bit in range(width):
        table[:, 1:] += table[values ^ 1 << bit, :-1]
    return table


def _aggregate_counts(fingerprints: DataFrame, count_fn, n_cells: int) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_cells, np.int64)
        for batch in batches:
            total += (
                count_fn(_unpack_bits(batch[0].to_numpy())).astype(np.int64).ravel()
            )
        yield pa.record_batch({"cell": np.flatnonzero(total), "n": total[total != 0]})

    sums = (
        fingerprints.mapInArrow(sum_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .collect()
    )
    table = np.zeros(n_cells)
    for cell, value in sums:
        table[cell] = value
    return table


def find_near_duplicate_edges(
    fingerprints: DataFrame, distance: int, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all distinct pairs within ``distance`` bits.

    Each task returns a spanning forest of its verified pairs rather than every pair. Buckets with more than
    ``rows_per_bucket`` rows, such as large near-duplicate clusters, have their fingerprints joined on Hamming-space
    midpoints instead. This fallback is also exact, and its cost is linear in the number of fingerprints.
    """
    if not 0 <= distance < _BITS // 4:
        raise ValueError(f"distance must be 0 to {_BITS // 4 - 1}")
    fingerprints = fingerprints.select("fingerprint")
    entries = fingerprints.mapInArrow(
        partial(
            _generate_pigeonhole_entries, plan=Partitioning.fit(fingerprints, distance)
        ),
        _ENTRIES_SCHEMA,
    )
    hot_buckets = summarise_groups(
        entries, ["part", "key"], min_size=rows_per_bucket + 1
    )
    if hot_buckets.largest:
        entries_with_size = join_groups(
            entries, hot_buckets, spread_by=["fingerprint"], how="left"
        )
        hot_fingerprints = (
            entries_with_size.filter(col("group_size").isNotNull())
            .select("fingerprint")
            .distinct()
        )
        midpoints = hot_fingerprints.mapInArrow(
            partial(_generate_midpoint_entries, distance=distance), _ENTRIES_SCHEMA
        )
        entries = (
            entries_with_size.filter(col("group_size").isNull())
            .select(*entries.columns)
            .union(midpoints)
        )
    buckets = entries.repartition("part", "key").sortWithinPartitions(
        "key", "part", "probe"
    )
    return buckets.mapInArrow(
        partial(_link_buckets, distance=distance), "a bigint, b bigint"
    )


def _generate_entries(
    part: int, is_probe: bool, fingerprints: np.ndarray, bits: list[int], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield an entry for every key within Hamming distance ``radius`` of each fingerprint masked to ``bits``."""
    flips = _flip_masks(bits, radius)
    mask = _to_signed([sum(1 << bit for bit in bits)])
    chunk_size = max(1, _ROWS_PER_STEP // len(flips))
    for start in range(0, len(fingerprints), chunk_size):
        chunk = fingerprints[start : start + chunk_size]
        keys = ((chunk & mask)[:, None] ^ flips).ravel()
        columns = [
            np.full(len(keys), part, np.int8),
            keys,
            np.full(len(keys), is_probe),
            np.repeat(chunk, len(flips)),
        ]
        yield pa.record_batch(columns, ["part", "key", "probe", "fingerprint"])


def _generate_pigeonhole_entries(
    batches: Iterator[pa.RecordBatch], plan: Partitioning
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch[0].to_numpy()
        for part, thresholds in enumerate(
            allocate_thresholds(plan.costs(fingerprints)).T
        ):
            yield from _generate_entries(part, False, fingerprints, plan.parts[part], 0)
            for radius in np.unique(thresholds[thresholds >= 0]):
                yield from _generate_entries(
                    part,
                    True,
                    fingerprints[thresholds == radius],
                    plan.parts[part],
                    radius,
                )


def _generate_midpoint_entries(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _generate_entries(
            -1, False, batch[0].to_numpy(), list(range(_BITS)), distance // 2
        )
        yield from _generate_entries(
            -1, True, batch[0].to_numpy(), list(range(_BITS)), distance - distance // 2
        )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    pending_rows = np.zeros((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                pending_rows,
                [column.to_numpy(zero_copy_only=False) for column in batch.columns],
            ]
        )
        last_bucket_start = np.flatnonzero(
            run_start_mask(rows[0]) | run_start_mask(rows[1])
        ).max(initial=0)
        yield _link_sorted(*rows[:, :last_bucket_start], distance)
        pending_rows = rows[:, last_bucket_start:]
    yield _link_sorted(*pending_rows, distance)


def _link_sorted(
    parts: np.ndarray,
    keys: np.ndarray,
    is_probe: np.ndarray,
    fingerprints: np.ndarray,
    distance: int,
) -> pa.RecordBatch:
    """Verify each probe against the index rows, which sort first in its bucket, and return a spanning forest."""
    starts, sizes = find_runs(run_start_mask(parts) | run_start_mask(keys))
    probes = np.flatnonzero(is_probe)
    bucket_ids = np.repeat(np.arange(len(starts)), sizes)[probes]
    n_candidates = (sizes - np.bincount(bucket_ids, minlength=len(sizes)))[bucket_ids]
    unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    for chunk in np.split(
        np.arange(len(probes)),
        np.flatnonzero(np.diff(np.cumsum(n_candidates) // _ROWS_PER_STEP)) + 1,
    ):
        a = np.repeat(probes[chunk], n_candidates[chunk])
        b = expand_ranges(starts[bucket_ids[chunk]], n_candidates[chunk])
        is_match = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= distance
        )
        roots = _union_components(roots, node_ids[a[is_match]], node_ids[b[is_match]])
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {
            "a": unique_fingerprints[has_parent],
            "b": unique_fingerprints[roots[has_parent]],
        }
    )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
