"""Deduplicate sliding windows of consecutive units, such as words or lines, across a corpus.

Each window gets a 64-bit Rabin-Karp hash and is bucketed by a second one. Tasks first deduplicate within each chunk of
documents, so a hash is shuffled only once per chunk however common the passage is. The remaining windows are shuffled
as packed arrays, at about ten bytes each. The bucket count scales with the text size, so bucket size is independent of
the corpus. Duplicates are then repacked, shuffled by document and merged into maximal ranges.

A chunk is partitioned into at most ``MAX_FAN_OUT`` buckets; otherwise its shuffle blocks would shrink to single
windows. When more buckets are needed, an intermediate shuffle (the relay) reads each bucket's blocks in chunks,
deduplicates each chunk and partitions the rest into sub-buckets (branches). The hash collision probability per window
is below 1e-12 without the intermediate shuffle, and below 1e-10 at 100 TB.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, spark_partition_id
from xxhash import xxh3_64_intdigest

from hireloom.llm.arrays import run_start_mask, find_runs
from hireloom.llm.corpus import Corpus
from hireloom.llm.texts import iter_rows, iter_chunks, map_texts, to_utf8_bytes
from hireloom.session import get_shuffle_partitions

TEXT_BYTES_PER_BUCKET = 6_000_000
TEXT_BYTES_PER_CHUNK = 4_000_000
WINDOWS_PER_RELAY_CHUNK = 1_000_000
MAX_FAN_OUT = 16_384

SplitFn = Callable[[bytes], Sequence[bytes]]
CutFn = Callable[[bytes, list[tuple[int, int]]], bytes]

# Odd multipliers for the two polynomial hashes, which are computed modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_BUCKET_HASH_BASE = 0xD1342543DE82EF95
_SHUFFLE_BLOCKS_SCHEMA = "bucket int, settled boolean, size int, windows binary"
_RANGES_SCHEMA = "array<struct<start:int, end:int>>"


class _Windows(NamedTuple):
    """Windows stored as parallel arrays of 64-bit integers."""

    hash: np.ndarray
    rank: np.ndarray
    variant: np.ndarray
    start: np.ndarray

    def take(self, index: np.ndarray) -> "_Windows":
        return _Windows(*(column[index] for column in self))

    def pack(self) -> bytes:
        """Serialize as raw hashes followed by position deltas, zigzag-encoded, byte-shuffled and compressed."""
        deltas = np.diff(self[1:], prepend=0)
        zigzag = (deltas << 1) ^ (deltas >> 63)
        byte_planes = zigzag.view(np.uint8).reshape(-1, 8).T.tobytes()
        return self.hash.tobytes() + pa.compress(byte_planes, "zstd", asbytes=True)

    @staticmethod
    def unpack(size: int, payload: bytes) -> np.ndarray:
        byte_planes = np.frombuffer(
            pa.decompress(payload[8 * size :], 24 * size, "zstd"), np.uint8
        )
        zigzag = (
            np.ascontiguousarray(byte_planes.reshape(8, -1).T)
            .view(np.uint64)
            .reshape(3, size)
        )
        deltas = ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64)
        return np.vstack(
            [np.frombuffer(payload, np.int64, size), np.cumsum(deltas, axis=1)]
        )

    def are_later(self) -> np.ndarray:
        """Return a mask of the windows whose hash also occurs at an earlier position."""
        order = np.argsort(self.hash)
        _, run_lengths = find_runs(run_start_mask(self.hash[order]))
        repeated = order[np.repeat(run_lengths > 1, run_lengths)]
        repeated = repeated[np.lexsort(self.take(repeated)[::-1])]
        run_starts, run_lengths = find_runs(run_start_mask(self.hash[repeated]))
        earliest = np.repeat(repeated[run_starts], run_lengths)
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[repeated] = np.any(
            [column[repeated] != column[earliest] for column in self[1:]], axis=0
        )
        return is_duplicate


def remove_duplicate_windows(
    documents: DataFrame, split: SplitFn, remove_ranges: CutFn, width: int, report: str
) -> DataFrame:
    """Remove from each ``text`` the units covered by any occurrence of a window after its first.

    ``split`` splits a text into units, and ``remove_ranges`` returns the text without the given ranges of units. The
    ``report`` column holds ``n_units``, ``n_removed`` and the maximal half-open ``ranges`` of removed units.
    """
    if width < 1:
        raise ValueError("a window needs at least one unit")
    corpus = Corpus.measure(documents)
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    required_buckets = num_partitions * (
        corpus.text_bytes // (num_partitions * TEXT_BYTES_PER_BUCKET) + 1
    )
    buckets = min(required_buckets, MAX_FAN_OUT)
    branches = -(-required_buckets // MAX_FAN_OUT)

    def group_by_bucket(blocks: DataFrame) -> GroupedData:
        blocks = (
            _repartition_blocks(blocks, buckets, branches) if branches > 1 else blocks
        )
        return blocks.repartitionById(num_partitions, "bucket").groupBy("bucket")

    window_blocks = corpus.texts().mapInArrow(
        partial(_partition_windows, split=split, width=width, buckets=buckets),
        _SHUFFLE_BLOCKS_SCHEMA,
    )
    duplicates = group_by_bucket(window_blocks).applyInArrow(
        lambda blocks: _find_duplicate_windows(blocks, buckets), _SHUFFLE_BLOCKS_SCHEMA
    )
    merged_schema = f"rank bigint, variant int, ranges {_RANGES_SCHEMA}"
    merged_ranges = group_by_bucket(duplicates).applyInArrow(
        lambda blocks: _merge_duplicate_ranges(blocks, width), merged_schema
    )
    annotated, finding_col = corpus.with_finding(merged_ranges)

    def deduplicate_text(text: bytes, ranges: list[dict] | None) -> tuple:
        ranges = [(removed["start"], removed["end"]) for removed in ranges or ()]
        deduplicated = remove_ranges(text, ranges) if ranges else None
        return deduplicated, (
            len(split(text)),
            sum(end - start for start, end in ranges),
            ranges,
        )

    result_schema = f"kept binary, report struct<n_units:bigint, n_removed:bigint, ranges:{_RANGES_SCHEMA}>"
    result = annotated.withColumn(
        finding_col,
        map_texts(
            lambda: partial(map, deduplicate_text),
            result_schema,
            to_utf8_bytes("text"),
            finding_col,
        ),
    )
    text = coalesce(col(finding_col)["kept"].cast("string"), "text")
    return result.withColumns({"text": text, report: col(finding_col)["report"]}).drop(
        finding_col
    )


def rolling_hashes(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Compute the polynomial hash of each window of ``width`` values from the difference of two prefix hashes."""
    num_windows = max(len(values) - width + 1, 0)
    prefix_hashes = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), base, np.uint64)),
        out=prefix_hashes[1:],
    )
    return (prefix_hashes[width:] - prefix_hashes[:num_windows]) * np.cumprod(
        np.full(num_windows, pow(base, -1, 2**64), np.uint64)
    )


def _hash_windows(
    rows: list[tuple], split: SplitFn, width: int, buckets: int
) -> tuple[_Windows, np.ndarray]:
    ranks, variants, texts = zip(*rows, strict=True)
    hashes_per_text = [
        np.fromiter(map(xxh3_64_intdigest, split(text)), np.uint64) for text in texts
    ]
    unit_hashes = np.concatenate(hashes_per_text)
    unit_counts = np.array(list(map(len, hashes_per_text)))
    offsets = np.arange(len(unit_hashes)) - np.repeat(
        np.cumsum(unit_counts) - unit_counts, unit_counts
    )
    valid_starts = np.flatnonzero(
        offsets + width <= np.repeat(unit_counts, unit_counts)
    )
    window_counts = np.maximum(unit_counts - width + 1, 0)
    window_hashes = rolling_hashes(unit_hashes, width, _HASH_BASE)[valid_starts].view(
        np.int64
    )
    bucket_ids = (
        (rolling_hashes(unit_hashes, width, _BUCKET_HASH_BASE)[valid_starts] >> 32)
        * np.uint64(buckets)
    ) >> 32
    return (
        _Windows(
            window_hashes,
            np.repeat(ranks, window_counts),
            np.repeat(variants, window_counts),
            offsets[valid_starts],
        ),
        bucket_ids,
    )


def _pack_window_blocks(
    windows: _Windows, bucket_ids: np.ndarray, settled: bool
) -> pa.RecordBatch:
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    run_starts, sizes = find_runs(run_start_mask(bucket_ids[order]))
    payloads = [
        windows.take(order[start : start + size]).pack()
        for start, size in zip(run_starts, sizes, strict=True)
    ]
    target_buckets = bucket_ids[order[run_starts]].astype(np.int32)
    columns = [
        target_buckets,
        np.full(len(sizes), settled),
        sizes.astype(np.int32),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "settled", "size", "windows"])


def _pack_duplicate_blocks(duplicates: _Windows, buckets: int) -> pa.RecordBatch:
    """Pack confirmed duplicates into blocks bucketed by document. Their hashes are no longer needed and are zeroed."""
    bucket_ids = (
        (duplicates.rank + duplicates.variant).view(np.uint64) * np.uint64(_HASH_BASE)
        >> 32
    ) % buckets
    return _pack_window_blocks(
        duplicates._replace(hash=np.zeros_like(duplicates.hash)),
        bucket_ids,
        settled=True,
    )


def _unpack_blocks(blocks: pa.Table) -> _Windows:
    return _deserialize_windows(
        blocks["size"].to_pylist(), (payload.as_py() for payload in blocks["windows"])
    )


def _deserialize_windows(sizes: Sequence[int], payloads: Iterable[bytes]) -> _Windows:
    columns = np.empty((4, sum(sizes)), np.int64)
    offset = 0
    for size, payload in zip(sizes, payloads, strict=True):
        columns[:, offset : offset + size] = _Windows.unpack(size, payload)
        offset += size
    return _Windows(*columns)


def _partition_windows(
    batches: Iterator[pa.RecordBatch], split: SplitFn, width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for rows in iter_chunks(
        iter_rows(batches), TEXT_BYTES_PER_CHUNK, lambda row: len(row[-1]) + 64
    ):
        windows, bucket_ids = _hash_windows(rows, split, width, buckets)
        is_duplicate = windows.are_later()
        yield _pack_duplicate_blocks(windows.take(is_duplicate), buckets)
        yield _pack_window_blocks(
            windows.take(~is_duplicate), bucket_ids[~is_duplicate], settled=False
        )


def _repartition_blocks(blocks: DataFrame, buckets: int, branches: int) -> DataFrame:
    """Repack blocks into ``branches`` times as many buckets, salting each ``branches`` ways by source partition."""
    salted = blocks.repartition("bucket", spark_partition_id() % branches)
    # A total order makes retries deterministic: a rerun task builds the same chunks and routes each window identically.
    sorted_blocks = salted.sortWithinPartitions("bucket", "settled", "size", "windows")
    return sorted_blocks.mapInArrow(
        partial(_rebucket_windows, buckets=buckets, branches=branches),
        _SHUFFLE_BLOCKS_SCHEMA,
    )


def _rebucket_windows(
    batches: Iterator[pa.RecordBatch], buckets: int, branches: int
) -> Iterator[pa.RecordBatch]:
    for (bucket, known_duplicates), blocks in groupby(
        iter_rows(batches), itemgetter(0, 1)
    ):
        for chunk in iter_chunks(blocks, WINDOWS_PER_RELAY_CHUNK, itemgetter(2)):
            *_, sizes, payloads = zip(*chunk, strict=True)
            windows = _deserialize_windows(sizes, payloads)
            is_duplicate = (
                np.ones(sum(sizes), bool) if known_duplicates else windows.are_later()
            )
            first_occurrences = windows.take(~is_duplicate)
            yield _pack_duplicate_blocks(windows.take(is_duplicate), buckets * branches)
            yield _pack_window_blocks(
                first_occurrences,
                bucket + buckets * ((first_occurrences.hash >> 32) % branches),
                settled=False,
            )


def _find_duplicate_windows(blocks: pa.Table, buckets: int) -> pa.Table:
    is_known_duplicate = blocks["settled"].to_numpy()
    windows = _unpack_blocks(blocks.filter(~is_known_duplicate))
    new_duplicates = pa.table(
        _pack_duplicate_blocks(windows.take(windows.are_later()), buckets)
    )
    return pa.concat_tables(
        [blocks.filter(is_known_duplicate).cast(new_duplicates.schema), new_duplicates]
    )


def _merge_duplicate_ranges(blocks: pa.Table, width: int) -> pa.Table:
    duplicates = _unpack_blocks(blocks)
    _, rank, variant, start = duplicates.take(np.lexsort(duplicates[:0:-1]))
    is_new_document = run_start_mask(rank) | run_start_mask(variant)
    run_starts, run_lengths = find_runs(
        is_new_document | (np.diff(start, prepend=0) > width)
    )
    bounds = np.array(
        [start[run_starts], start[run_starts + run_lengths - 1] + width], np.int32
    )
    offsets = np.append(np.flatnonzero(is_new_document[run_starts]), len(run_starts))
    ranges = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(bounds), ["start", "end"])
    )
    return pa.table(
        {
            "rank": rank[is_new_document],
            "variant": variant[is_new_document].astype(np.int32),
            "ranges": ranges,
        }
    )
