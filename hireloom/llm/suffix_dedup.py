"""Exact byte-level substring deduplication using a bucketed sparse suffix array.

1. For each window of ``min_bytes``, select its minimizer (the ``core`` column): the shorter substring with the smallest
   hash. Identical windows have identical minimizers. Consecutive windows that share a minimizer form a *segment*.
2. Count the minimizers, shuffling only hashes and positions. A segment with a unique minimizer has no duplicates.
3. Group the remaining segments by minimizer and sort them backwards from it to find candidate match starts.
   Sort the suffixes at those starts; adjacent ones with a common prefix of at least ``min_bytes`` are duplicates.
4. Salt any minimizer with too many segments for one task into slices. Split its distinct segments into shorter ones
   with longer minimizers and repeat until the groups are small, so that matches across slices are also found.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from hireloom.llm.arrays import expand_ranges, run_start_mask, find_runs
from hireloom.llm.corpus import DOCUMENT_KEY, Corpus
from hireloom.llm.suffix_sort import sort_suffixes
from hireloom.llm.texts import iter_rows, iter_chunks, small_batches, to_utf8_bytes
from hireloom.operators.skew import GROUP_SIZE, join_groups, summarise_groups
from hireloom.operators.sparse_join import SparseSide
from hireloom.scratch import stage

SEGMENTS_PER_SLICE = 4096

_CORE_OFFSETS = 256
_NARROWING_FACTOR = 16
_WINDOWS_PER_SCAN = 1 << 16
_SEGMENTS_PER_BATCH = 8192
_BYTES_PER_SORT = 2_000_000
_MAX_TEXT_OFFSET = 2**31 - 1
_POSITION_MASK = np.uint64((1 << 20) - 1)
_CORE_HASH_BASE = 0x9E3779B97F4A7C15
_POSITIONS_SCHEMA = "rank bigint, variant int, start int, end int, core int, key bigint"
_SEGMENTS_SCHEMA = pa.schema(
    {
        "rank": pa.int64(),
        "variant": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "core": pa.int32(),
        "key": pa.int64(),
        "bytes": pa.binary(),
    }
)


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 400,
    segments_per_slice: int = SEGMENTS_PER_SLICE,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. Matches never cross document boundaries.
    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as half-open byte ranges, and
    the ``kept`` bytes, which are binary because a span may end mid-character. Other input columns are ignored.

    Null text is treated as empty, and long texts are not truncated. IDs may be null or duplicated; a repeated row
    counts as another occurrence. ``segments_per_slice`` bounds task memory and does not affect the result.
    """
    if min_bytes < 1 or segments_per_slice < 2:
        raise ValueError(
            "min_bytes must be at least 1 and segments_per_slice at least 2"
        )
    corpus = Corpus.measure(documents.select("doc_id", "text"))
    with small_batches(documents.sparkSession):
        repeated_spans = _find_repeated_spans(
            corpus.texts(), min_bytes, segments_per_slice
        )
    annotated, gaps_col = corpus.with_findings(
        repeated_spans, _find_gaps(collect_list("start"), collect_list("end"))
    )
    return annotated.select(
        "doc_id",
        F.length(to_utf8_bytes("text")).cast("bigint").alias("n_bytes"),
        coalesce(_spans_between(col(gaps_col)), F.array()).alias("spans"),
        coalesce(
            _concat_byte_ranges(to_utf8_bytes("text"), col(gaps_col)),
            to_utf8_bytes("text"),
        ).alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, segments_per_slice: int
) -> DataFrame:
    """Return byte ranges covering all duplicates. In intermediate results, a null ``key`` marks such a range."""
    offsets = min(_CORE_OFFSETS, 2 * length // 3 + 1)
    rows = stage(
        texts.mapInArrow(
            partial(_find_segments, length=length, offsets=offsets), _POSITIONS_SCHEMA
        ),
        "segments",
    )
    results = [rows]
    while True:
        segments = rows.filter(col("key").isNotNull())
        minimizer_groups = summarise_groups(segments, ["key"], min_size=2)
        candidates = join_groups(
            segments, minimizer_groups, spread_by=[*DOCUMENT_KEY, "start"]
        )
        if "bytes" not in candidates.columns:
            candidates = _with_segment_bytes(candidates, texts)
        num_slices = ceil(col(GROUP_SIZE) / segments_per_slice)
        salted = candidates.select(
            *_SEGMENTS_SCHEMA.names,
            when(num_slices > 1, pmod(xxhash64(*DOCUMENT_KEY, "start"), num_slices)),
        )
        buckets = (
            salted.toDF(*_SEGMENTS_SCHEMA.names, "slice")
            .repartition("key", "slice")
            .sortWithinPartitions("key", "slice")
        )
        sort_partition = partial(_sort_buckets, length=length, offsets=offsets)
        rows = stage(
            buckets.mapInArrow(sort_partition, f"{_POSITIONS_SCHEMA}, bytes binary"),
            "repeats",
        )
        results.append(rows)
        if minimizer_groups.largest <= segments_per_slice:
            spans = (
                result.filter(col("key").isNull()).select(*DOCUMENT_KEY, "start", "end")
                for result in results
            )
            return reduce(DataFrame.union, spans)
        offsets = _narrow_offset_count(offsets)


def _narrow_offset_count(offsets: int) -> int:
    return -(-offsets // _NARROWING_FACTOR)


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach each segment's bytes. A text with segments is shuffled once, regardless of how many it has."""
    position_struct = struct("start", "end", "core", "key", GROUP_SIZE)
    positions_by_doc = (
        segments.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(position_struct).alias("places"))
    )
    staged = SparseSide.stage(positions_by_doc, "wanted")
    joined = staged.sift(texts, DOCUMENT_KEY).join(
        staged.rows.hint("shuffle_hash"), DOCUMENT_KEY
    )
    # Spark's built-in substring would copy the entire binary text for each segment.
    return joined.mapInArrow(
        _cut_segments, f"{_POSITIONS_SCHEMA}, {GROUP_SIZE} bigint, bytes binary"
    )


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        positions = pa.RecordBatch.from_struct_array(batch["places"].flatten())
        parent_indices = batch["places"].value_parent_indices()
        texts = [memoryview(text.as_buffer()) for text in batch["text"]]
        for offset in range(0, len(parent_indices), _SEGMENTS_PER_BATCH):
            chunk, row_indices = positions.slice(
                offset, _SEGMENTS_PER_BATCH
            ), parent_indices.slice(offset, _SEGMENTS_PER_BATCH)
            bounds = zip(
                *(
                    column.to_numpy().tolist()
                    for column in (row_indices, chunk["start"], chunk["end"])
                ),
                strict=True,
            )
            segment_bytes = _binary_array(
                [texts[row][start:end] for row, start, end in bounds]
            )
            doc_keys = batch.select(DOCUMENT_KEY).take(row_indices)
            yield pa.record_batch(
                [*doc_keys.columns, *chunk.columns, segment_bytes],
                [*DOCUMENT_KEY, *chunk.column_names, "bytes"],
            )


def _binary_array(values: list[memoryview]) -> pa.Array:
    """Build an array on an exact-size buffer. ``pa.array`` reallocates as it grows, and Arrow retains that memory."""
    offsets = pa.array(np.cumsum([0, *map(len, values)]), pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(values), [*offsets.buffers(), pa.py_buffer(b"".join(values))]
    )


def _find_segments(
    batches: Iterator[pa.RecordBatch], length: int, offsets: int
) -> Iterator[pa.RecordBatch]:
    scan_length = _WINDOWS_PER_SCAN + length - 1
    powers = np.cumprod(np.full(scan_length + 1, _CORE_HASH_BASE, np.uint64))[1:]
    inverses = np.cumprod(
        np.full(scan_length, pow(_CORE_HASH_BASE, -1, 2**64), np.uint64)
    )
    for rows in iter_chunks(
        iter_rows(batches), _BYTES_PER_SORT, lambda row: len(row[-1])
    ):
        position_arrays, doc_keys = [], []
        for *doc_key, text in rows:
            for start in range(0, len(text) - length + 1, _WINDOWS_PER_SCAN):
                positions = _compute_segments(
                    text[start : start + scan_length], length, offsets, powers, inverses
                )
                positions[:2] += start
                position_arrays.append(positions)
                doc_keys.append(doc_key)
        if position_arrays:
            rank, variant = np.repeat(
                doc_keys, [positions.shape[1] for positions in position_arrays], axis=0
            ).T
            start, end, minimizer_offset, key = np.hstack(position_arrays)
            columns = [
                rank,
                variant,
                start,
                end,
                minimizer_offset,
                pa.array(key, mask=minimizer_offset < 0),
            ]
            yield pa.record_batch(columns, _SEGMENTS_SCHEMA.names[:-1]).cast(
                _SEGMENTS_SCHEMA.remove(len(columns))
            )


def _compute_segments(
    text: bytes, length: int, offsets: int, powers: np.ndarray, inverses: np.ndarray
) -> np.ndarray:
    """Return a text's segments as an array with four rows: start, end, minimizer offset and minimizer hash."""
    minimizer_length = length - offsets + 1
    prefix_sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(np.frombuffer(text, np.uint8) * powers[: len(text)], out=prefix_sums[1:])
    hashes = (
        prefix_sums[minimizer_length:] - prefix_sums[:-minimizer_length]
    ) * inverses[: len(prefix_sums) - minimizer_length]
    window_minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < offsets:
        step = min(width, offsets - width)
        window_minima = np.minimum(window_minima[:-step], window_minima[step:])
        width += step
    starts, window_counts = find_runs(run_start_mask(window_minima))
    minimizer_starts = (window_minima[starts] & _POSITION_MASK).view(np.int64)
    ends = starts + window_counts + length - 1
    positions = np.array(
        [
            starts,
            ends,
            minimizer_starts - starts,
            hashes[minimizer_starts].view(np.int64),
        ]
    )
    is_run_start = run_start_mask(
        (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
    )
    return (
        positions
        if is_run_start.all()
        else _collapse_periodic_segments(text, positions, is_run_start)
    )


def _collapse_periodic_segments(
    text: bytes, positions: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Collapse each run of identical segments in periodic text to its first segment and one span covering the run."""
    keep_mask = np.ones(len(is_run_start), bool)
    run_starts, run_lengths = find_runs(is_run_start)
    for run_start, run_length in zip(
        run_starts[run_lengths > 1], run_lengths[run_lengths > 1], strict=True
    ):
        run = positions[:, run_start : run_start + run_length]
        if len({text[start:end] for start, end in run[:2].T.tolist()}) == 1:
            run[:3, 1] = run[0, 0], run[1, -1], -1
            keep_mask[run_start + 2 : run_start + run_length] = False
    return positions[:, keep_mask]


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], length: int, offsets: int
) -> Iterator[pa.RecordBatch]:
    buckets = (list(rows) for _, rows in groupby(iter_rows(batches), itemgetter(5, 7)))
    for chunk in iter_chunks(
        buckets, _BYTES_PER_SORT, lambda rows: len(rows) * (length + offsets)
    ):
        rank, variant, start, _, minimizer_offset, _, texts, _ = zip(
            *(row for rows in chunk for row in rows), strict=True
        )
        bucket_ids = np.repeat(np.arange(len(chunk)), list(map(len, chunk)))
        segment_ids, match_starts, match_ends = _find_repeats_in_buckets(
            texts, np.array(minimizer_offset) + length - offsets + 1, bucket_ids, length
        )
        rank, variant, start = np.array([rank, variant, start])[:, segment_ids]
        columns = [
            rank,
            variant,
            start + match_starts,
            start + match_ends,
            *[pa.nulls(len(segment_ids))] * 3,
        ]
        yield pa.record_batch(columns, _SEGMENTS_SCHEMA.names).cast(_SEGMENTS_SCHEMA)
        for rows in chunk:
            if rows[0][-1] is not None:
                yield _narrow_segments(rows, length, _narrow_offset_count(offsets))


def _find_repeats_in_buckets(
    segments: tuple[bytes, ...],
    minimizer_ends: np.ndarray,
    bucket_ids: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices and match bounds of segments sharing ``length`` bytes around their minimizer within a bucket."""
    text = b"".join(segments)
    segment_ends = np.cumsum(list(map(len, segments)))
    segment_starts = np.append(0, segment_ends[:-1])
    minimizer_ends = segment_starts + minimizer_ends
    backward_order, backward_lcp = sort_suffixes(
        text[::-1], len(text) - minimizer_ends, len(text) - segment_starts, bucket_ids
    )

    match_starts = segment_ends.copy()
    match_ends = segment_starts.copy()
    for intervals in iter_chunks(
        _iter_lcp_intervals(backward_lcp),
        _BYTES_PER_SORT // 16,
        lambda array: array.shape[1],
    ):
        members, depths, interval_ids = np.hstack(intervals)
        segment_ids = backward_order[members]
        starts = minimizer_ends[segment_ids] - depths
        long_enough = segment_ends[segment_ids] - starts >= length
        segment_ids = segment_ids[long_enough]
        starts = starts[long_enough]
        order, lcp = sort_suffixes(
            text, starts, segment_ends[segment_ids], interval_ids[long_enough]
        )
        matches = np.flatnonzero(lcp >= length)
        for suffixes in (order[matches - 1], order[matches]):
            np.minimum.at(match_starts, segment_ids[suffixes], starts[suffixes])
            np.maximum.at(
                match_ends, segment_ids[suffixes], starts[suffixes] + lcp[matches]
            )
    # Every match in a segment contains its minimizer, so the matches merge into one contiguous range.
    repeated = np.flatnonzero(match_starts < match_ends)
    return (
        repeated,
        (match_starts - segment_starts)[repeated],
        (match_ends - segment_starts)[repeated],
    )


def _iter_lcp_intervals(lcp: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the longest common prefix (LCP) intervals at each depth as three rows: member, depth and interval ID."""
    for depth in np.unique(lcp[lcp >= 0]):
        run_starts, run_lengths = find_runs(lcp < depth)
        branching_runs = np.unique(
            np.searchsorted(run_starts, np.flatnonzero(lcp == depth), "right") - 1
        )
        members = expand_ranges(run_starts[branching_runs], run_lengths[branching_runs])
        interval_ids = np.repeat(
            depth * len(lcp) + branching_runs, run_lengths[branching_runs]
        )
        yield np.array([members, np.full(len(members), depth), interval_ids])


def _narrow_segments(rows: list[tuple], length: int, offsets: int) -> pa.RecordBatch:
    """Split segments into distinct subsegments of at most ``offsets`` windows, keyed by the windows' overlap."""
    subsegments = {}
    for rank, variant, start, _, minimizer_offset, _, text, _ in {
        row[6]: row for row in rows
    }.values():
        for new_offset in range(minimizer_offset, -1, -offsets):
            first_window = max(0, new_offset - offsets + 1)
            last_window = min(len(text) - length, new_offset)
            if first_window <= last_window:
                key = (
                    xxh3_64_intdigest(
                        text[new_offset : new_offset + length - offsets + 1]
                    )
                    >> 1
                )
                subsegment = text[first_window : last_window + length]
                subsegments[subsegment] = (
                    rank,
                    variant,
                    start + first_window,
                    start + last_window + length,
                    new_offset - first_window,
                    key,
                    subsegment,
                )
    return pa.record_batch(
        list(map(list, zip(*subsegments.values(), strict=True))),
        schema=_SEGMENTS_SCHEMA,
    )


def _range(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _find_gaps(starts: Column, ends: Column) -> Column:
    """Return the sorted gaps between the given ranges, always including the leading and trailing gaps.

    With starts and ends sorted independently, no range covers the interval from the i-th end to the (i + 1)-th start.
    """
    ends = array_prepend(sort_array(ends), 0)
    starts = array_append(sort_array(starts), _MAX_TEXT_OFFSET)
    return F.filter(
        zip_with(ends, starts, _range), lambda gap, i: (i == 0) | (gap.start < gap.end)
    )


def _spans_between(gaps: Column) -> Column:
    num_spans = size(gaps) - 1
    return zip_with(
        F.slice(gaps.end, 1, num_spans), F.slice(gaps.start, 2, num_spans), _range
    )


def _concat_byte_ranges(text: Column, ranges: Column) -> Column:
    """Concatenate byte ranges of ``text``. ``array_join`` needs strings, but Spark's casts preserve invalid UTF-8."""

    def concat_ranges(full_text: Column) -> Column:
        parts = transform(
            ranges,
            lambda span: full_text.substr(span.start + 1, span.end - span.start).cast(
                "string"
            ),
        )
        return array_join(parts, "").cast("binary")

    # Bind the text to a lambda variable so it is copied once rather than once per range.
    return transform(F.array(text), concat_ranges)[0]
