"""Fuzzy matching of names within edit distance 1 and close in time, without pairwise comparison.

Two distinct strings have edit distance 1 if and only if both match a pattern "prefix, at most one character, suffix".
A string of length n matches 2n + 1 patterns, indexed by their wildcard position, or gap: gap 2i is the insertion point
before character i, and gap 2i + 1 is that character. All strings that match a pattern are within one edit of each
other, so it is enough to link each to the previous one in time order.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    datediff,
    explode,
    floor,
    lag,
    left,
    length,
    lit,
    right,
    sequence,
    sha2,
    shiftright,
    unix_date,
    when,
    xxhash64,
)

from hireloom.operators.skew import GROUP_SIZE
from hireloom.scratch import stage, stage_with_metric

# A task hashes all patterns in a block at once, using about 30 bytes of memory per pattern.
MAX_BLOCK_PATTERNS = 8_000_000
PATTERNS_PER_TASK = 16_000_000
PATTERNS_PER_SORT = 200_000

# Patterns at least this long are shuffled as SHA-256 digests, which caps the per-pattern cost of long free text.
_DIGEST_LENGTH = 64
_HASH_BASE = 0x9E3779B97F4A7C15
_WILDCARD_MARKER = np.uint64(0xC2B2AE3D27D4EB4F)


def find_candidates(df: DataFrame, keys: Sequence[str], max_days: int) -> DataFrame:
    """Return rows that may have a fuzzy name match with the same keys within ``max_days``, and the ``gaps`` to check.

    ``df`` must be staged and have ``id``, ``name`` and ``day`` in addition to the keys. Duplicate rows are collapsed
    into one ``node``, identified by their minimum id, with their count in ``group_size``.

    Rows with the same keys and period form a block. Each block is shuffled once to a task that finds the patterns
    shared by rows close in time, so names that only share a prefix or suffix add no further cost. Blocks too large
    for one task skip this filter and keep all their gaps, which :func:`link_candidates` partitions by pattern.
    """

    def aggregate_nodes(block_rows: DataFrame) -> DataFrame:
        grouped = block_rows.groupBy("block", *keys, "period", "name", "day")
        return grouped.agg(F.min("id").alias("node"), count("*").alias(GROUP_SIZE))

    with_blocks = _assign_blocks(df, keys, max_days)
    last_gap = 2 * length("name")
    block_sizes = with_blocks.groupBy("block").agg(
        F.sum(last_gap + 1).alias("patterns")
    )
    block_sizes, total_patterns = stage_with_metric(
        block_sizes, "blocks", F.sum("patterns")
    )
    oversized_blocks = broadcast(
        block_sizes.filter(col("patterns") > MAX_BLOCK_PATTERNS).select("block")
    )
    unfiltered = aggregate_nodes(
        with_blocks.join(oversized_blocks, "block", "left_semi")
    ).withColumn("gaps", sequence(lit(0), last_gap))

    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        (total_patterns or 0) // PATTERNS_PER_TASK,
    )
    partitioned = aggregate_nodes(
        with_blocks.join(oversized_blocks, "block", "left_anti").repartition(
            num_partitions, "block"
        )
    )
    schema = partitioned.withColumn("gaps", lit(None).cast("array<int>")).schema
    filtered = partitioned.sortWithinPartitions("block", "day").mapInArrow(
        partial(_filter_candidate_nodes, max_days=max_days), schema
    )
    return stage(filtered.union(unfiltered), "candidates")


def link_candidates(
    candidates: DataFrame, keys: Sequence[str], max_days: int
) -> DataFrame:
    """Return edges ``(a, b)`` connecting nodes with equal keys, names within one edit and dates within ``max_days``."""
    name, gap = col("name"), col("gap")
    prefix_length = shiftright(gap, 1)
    suffix_length = length(name) - shiftright(gap + 1, 1)
    pattern_text = concat(left(name, prefix_length), right(name, suffix_length))
    pattern_key = when(
        prefix_length + suffix_length < _DIGEST_LENGTH, pattern_text
    ).otherwise(sha2(pattern_text, 256))
    patterns = candidates.withColumn("gap", explode("gaps")).withColumns(
        {"head": prefix_length, "rest": pattern_key}
    )

    window = Window.partitionBy(*keys, "period", "head", "rest").orderBy("day", "node")
    previous_node = when(
        datediff("day", lag("day").over(window)) <= max_days, lag("node").over(window)
    )
    return patterns.select(col("node").alias("a"), previous_node.alias("b")).filter(
        col("b").isNotNull()
    )


def _assign_blocks(df: DataFrame, keys: Sequence[str], max_days: int) -> DataFrame:
    """Emit each row once per ``period`` its ``max_days`` lookahead overlaps, hashing keys and period into ``block``."""
    period_days = 8 * (max_days + 1)
    first_period, last_period = (
        floor((unix_date("day") + offset) / period_days) for offset in (0, max_days)
    )
    periods = df.withColumn("period", explode(sequence(first_period, last_period)))
    return periods.withColumn("block", xxhash64(*keys, "period"))


def _filter_candidate_nodes(
    batches: Iterator[pa.RecordBatch], max_days: int
) -> Iterator[pa.RecordBatch]:
    """Yield nodes with multiple rows or a shared pattern, adding ``gaps``. Input must be sorted by block and day."""
    for nodes in _rebatch_by_block(batches):
        row_indices, gaps = _find_shared_patterns(nodes, max_days)
        counts = np.bincount(row_indices, minlength=len(nodes))
        gap_lists = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)), gaps.astype(np.int32)
        )
        is_candidate = (counts > 0) | (nodes[GROUP_SIZE].to_numpy() > 1)
        yield from nodes.append_column("gaps", gap_lists).filter(
            is_candidate
        ).to_batches()


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted nodes into small tables of whole blocks, in batches of about ``PATTERNS_PER_SORT`` patterns."""
    buffer = []
    for batch in filter(len, batches):
        chunk_ids = np.cumsum(_pattern_counts(batch)) // PATTERNS_PER_SORT
        for start, size in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:],
            strict=True,
        ):
            nodes = batch.slice(start, size)
            blocks = nodes["block"].to_numpy()
            last_block_start = np.searchsorted(blocks, blocks[-1])
            if last_block_start or (
                buffer and buffer[-1]["block"][-1].as_py() != blocks[-1]
            ):
                yield pa.Table.from_batches([*buffer, nodes.slice(0, last_block_start)])
                buffer = []
            buffer.append(nodes.slice(last_block_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pattern_counts(nodes: pa.RecordBatch | pa.Table) -> np.ndarray:
    return 2 * np.asarray(pc.utf8_length(nodes["name"]), np.int64) + 1


def _find_shared_patterns(
    nodes: pa.Table, max_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and gaps of patterns that repeat within ``max_days``.

    Hash collisions can only add false positives.
    """
    hashes = np.concatenate(
        [_pattern_hashes(batch) for batch in nodes.to_batches() if len(batch)]
    )
    # Pack each position into the low bits of its hash, so one sort groups equal patterns and orders them by time.
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    hashes &= ~position_mask
    hashes |= np.arange(len(hashes), dtype=np.uint64)
    hashes.sort()
    same_hash = (hashes[1:] ^ hashes[:-1]) <= position_mask
    continues_run = np.append(False, same_hash)
    is_repeated = continues_run | np.append(same_hash, False)
    positions = (hashes[is_repeated] & position_mask).view(np.int64)
    continues_run = continues_run[is_repeated]

    row_offsets = np.append(0, np.cumsum(_pattern_counts(nodes)))
    row_indices = np.searchsorted(row_offsets, positions, "right") - 1
    continues_run[1:] &= (
        np.diff(nodes["day"].cast(pa.int32()).to_numpy()[row_indices]) <= max_days
    )
    name_codes = (
        nodes["name"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()[row_indices]
    )
    run_ids = np.cumsum(~continues_run) - 1
    names_differ = (
        np.bincount(run_ids, name_codes != name_codes[~continues_run][run_ids]) > 0
    )
    # One pattern is enough to link identical names, so keep only their first gap.
    first_gap_repeats = (np.bincount(run_ids) > 1)[run_ids] & (
        positions == row_offsets[row_indices]
    )
    positions = np.sort(positions[names_differ[run_ids] | first_gap_repeats])
    row_indices = np.searchsorted(row_offsets, positions, "right") - 1
    return row_indices, positions - row_offsets[row_indices]


def _pattern_hashes(nodes: pa.RecordBatch) -> np.ndarray:
    """For each node and gap, compute a polynomial hash of the name with a wildcard at that gap, salted by block."""
    # Terminate each name with a NUL character, which represents the insertion point at its end.
    text = "\0".join([*nodes["name"].to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lengths = _pattern_counts(nodes) // 2 + 1
    ends = np.cumsum(lengths)
    base = np.uint64(_HASH_BASE)
    weights = np.cumprod(np.full(lengths.max(), base))[
        np.arange(len(code_points)) - np.repeat(ends - lengths, lengths)
    ]
    prefix_sums = np.append(np.uint64(0), np.cumsum(code_points * weights))
    salts = nodes["block"].to_numpy().view(np.uint64)
    wildcard_prefixes = (
        prefix_sums[:-1]
        + np.repeat(salts - prefix_sums[ends - lengths], lengths)
        + _WILDCARD_MARKER * weights
    )
    totals = np.repeat(prefix_sums[ends], lengths)
    insertion_hashes = wildcard_prefixes + (totals - prefix_sums[:-1]) * base
    substitution_hashes = wildcard_prefixes + (totals - prefix_sums[1:])
    return np.delete(
        np.column_stack([insertion_hashes, substitution_hashes]).ravel(), 2 * ends - 1
    )
