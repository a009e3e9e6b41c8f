"""Detect benchmark contamination in documents using approximate string matching.

By the pigeonhole principle, an item split into k + 1 pieces has at least one piece intact after k edits, so a single
Aho-Corasick scan for all pieces finds every candidate position. Short pieces also match by chance, so candidates are
verified in two steps with Myers' edit distance algorithm. Pieces are grouped into spans that fit a machine word. By
the same principle, some span of j pieces must occur with fewer than j edits, and this check is vectorized over the
hits. Only the hits that pass are compared with the full item.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise, repeat

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from hireloom.llm.arrays import expand_ranges, merge_ranges
from hireloom.llm.corpus import DOCUMENT_KEY, Corpus, unique_column_name
from hireloom.llm.myers import min_substring_distance, position_bitmasks
from hireloom.llm.texts import (
    code_points,
    case_folding_table,
    iter_chunks,
    map_texts,
    to_utf8_bytes,
)
from hireloom.scratch import stage

ERROR_RATE = 0.1
MIN_ITEM_LENGTH = 20
ITEM_BYTES_PER_BLOCK = 2_000_000

_WORD_BITS = 64
_TEXT_BYTES_PER_CHUNK = 1_000_000
_CHARACTERS_PER_SCAN = 1 << 20
_HITS_PER_CHECK = 8192
_LETTER_CLASSES = 64
# Scripts without spaces between words: Thai and Lao, Myanmar, Khmer, kana and CJK ideographs.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0xE00, 0xF00),
        (0x1000, 0x10A0),
        (0x1780, 0x1800),
        (0x3000, 0x3130),
        (0x31F0, 0xA000),
        (0xF900, 0xFB00),
    ]
    + [(0xFF66, 0xFFA0), (0x20000, 0x40000)]
)
_LEAKS_SCHEMA = "array<struct<item_id:bigint, distance:int>>"


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_length: int = MIN_ITEM_LENGTH,
    report: str = "leaks",
    item_bytes_per_block: int = ITEM_BYTES_PER_BLOCK,
) -> DataFrame:
    """Annotate each document with the ``benchmark`` items (``item_id``, ``text``) found in its ``text``.

    Only lowercased letters and digits are compared. An item with n such characters may have up to ``error_rate * n``
    edits, rounded down. An item with fewer than ``min_length`` of them must match exactly and on word boundaries; in
    scripts without spaces, any character may begin or end a word. Null items and items with no letters or digits never
    match. The ``report`` column lists each distinct ``item_id`` found with its minimum edit ``distance``, sorted by
    id, and overwrites any existing column of that name.

    Items are broadcast in blocks of about ``item_bytes_per_block``, with one scan of the documents per block.
    Null and empty texts have no leaks, long texts are not truncated, and each row's result depends only on its text.
    """
    if not 0 <= error_rate <= 0.5:
        raise ValueError("error_rate must lie between 0 and 0.5")
    items_df = benchmark.select(
        col("item_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    ).distinct()
    n_blocks = max(
        1,
        -(
            -(items_df.agg(F.sum(F.length("text") + 8)).first()[0] or 0)
            // item_bytes_per_block
        ),
    )

    def find_block_leaks(block: int) -> Column:
        rows = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).collect()
        broadcast = documents.sparkSession.sparkContext.broadcast(
            [(item_id, bytes(text)) for item_id, text in rows]
        )
        return map_texts(
            partial(_build_searcher, broadcast, error_rate, min_length),
            _LEAKS_SCHEMA,
            to_utf8_bytes("text"),
        )

    if n_blocks == 1:
        return documents.withColumn(report, _keep_closest_per_item(find_block_leaks(0)))
    corpus = Corpus.measure(documents)
    findings_df = None
    for block in range(n_blocks):
        leaks_df = stage(
            corpus.texts().select(
                *DOCUMENT_KEY, explode(find_block_leaks(block)).alias("leak")
            ),
            "leaks",
        )
        findings_df = leaks_df if findings_df is None else findings_df.union(leaks_df)
    annotated_df, leaks_col = corpus.with_findings(findings_df, collect_set("leak"))
    return annotated_df.withColumn(
        report, _keep_closest_per_item(coalesce(leaks_col, array().cast(_LEAKS_SCHEMA)))
    ).drop(leaks_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop documents in which :func:`find_leaks` finds a benchmark item, preserving the schema."""
    leaks_col = unique_column_name(documents, "leaks")
    return (
        find_leaks(documents, benchmark, error_rate, report=leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _keep_closest_per_item(leaks: Column) -> Column:
    def keep_first(acc: Column, leak: Column) -> Column:
        is_duplicate = (size(acc) > 0) & try_element_at(
            acc, lit(-1)
        ).item_id.eqNullSafe(leak.item_id)
        return when(is_duplicate, acc).otherwise(array_append(acc, leak))

    return aggregate(sort_array(leaks), array().cast(_LEAKS_SCHEMA), keep_first)


def _build_searcher(items: Broadcast, error_rate: float, min_length: int):
    return PieceIndex(items.value, error_rate, min_length).search


class PieceIndex:
    """Aho-Corasick index over the pieces of benchmark items."""

    def __init__(
        self,
        items: Iterable[tuple[int | None, bytes]],
        error_rate: float,
        min_length: int,
    ):
        self._folding = case_folding_table()
        ids_by_text = defaultdict(list)
        for item_id, text in items:
            if len(chars := self._letters(text)):
                ids_by_text[chars.tobytes().decode("utf-32-le")].append(item_id)
        self._lengths = np.array(list(map(len, ids_by_text)), np.int64)
        self._short = self._lengths < min_length
        max_edits_per_item = (
            np.where(self._short, 0, error_rate * self._lengths).astype(int).tolist()
        )
        self._items = list(
            zip(ids_by_text, max_edits_per_item, ids_by_text.values(), strict=True)
        )

        postings = defaultdict(list)
        span_bitmasks = [np.zeros(_LETTER_CLASSES, np.uint64)]
        for item, (text, max_edits, _) in enumerate(self._items):
            for span in _split_into_spans(len(text), max_edits + 1):
                span_start = span[0][0]
                length = span[-1][1] - span[0][0]
                for start, end in span:
                    postings[text[start:end]].append(
                        (
                            item,
                            end,
                            len(span_bitmasks),
                            end - span_start,
                            length,
                            len(span) - 1,
                        )
                    )
                span_bitmasks.append(
                    _letter_class_bitmasks(text[span_start : span_start + length])
                )
        self._span_bits = np.concatenate(span_bitmasks)
        self._uses = np.array(list(chain.from_iterable(postings.values())), np.int64)
        self._use_counts = np.array(list(map(len, postings.values())), np.int64)
        self._first_use = np.cumsum(self._use_counts) - self._use_counts
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    def search(self, texts: Iterable[bytes]) -> Iterator[list[tuple[int | None, int]]]:
        """Yield a list of ``(item_id, edit distance)`` matches for each text."""
        for chunk in iter_chunks(texts, _TEXT_BYTES_PER_CHUNK):
            normalized = [self._letters(text) for text in chunk]
            offsets = np.cumsum([0, *map(len, normalized)])
            chars = np.concatenate(normalized)
            chunk_text = chars.tobytes().decode("utf-32-le")
            word_boundaries = (
                np.concatenate([*map(self._word_starts, chunk), [True]])
                if self._short.any()
                else None
            )
            leaks = [[] for _ in chunk]
            for (row, item), starts in self._likely_starts(
                chunk_text, chars, offsets, word_boundaries
            ).items():
                pattern, max_edits, item_ids = self._items[item]
                starts = np.array(list(starts))
                regions = np.clip(
                    [starts - max_edits, starts + len(pattern) + max_edits],
                    offsets[row],
                    offsets[row + 1],
                )
                distance = _min_edit_distance(
                    pattern,
                    {chunk_text[start:end] for start, end in merge_ranges(*regions)},
                )
                if distance <= max_edits:
                    leaks[row] += [(item_id, distance) for item_id in item_ids]
            yield from leaks

    def _letters(self, text: bytes) -> np.ndarray:
        casefolded = self._folding.take(code_points(text.decode(errors="replace")))
        return casefolded.compress(casefolded != 0)

    def _word_starts(self, text: bytes) -> np.ndarray:
        """Return a mask marking the letters and digits that may be preceded by a word boundary."""
        casefolded = self._folding.take(code_points(text.decode(errors="replace")))
        is_spaced_alnum = (casefolded != 0) & (
            np.searchsorted(_UNSPACED_SCRIPT_RANGES, casefolded, "right") % 2 == 0
        )
        return ~(is_spaced_alnum & np.append(False, is_spaced_alnum)[:-1]).compress(
            casefolded != 0
        )

    def _piece_hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end offsets and postings of matched pieces in bounded batches, with one entry per posting."""
        for start in range(0, len(text) if self._items else 0, _CHARACTERS_PER_SCAN):
            matches = self._automaton.iter(
                text[start : start + _CHARACTERS_PER_SCAN + _WORD_BITS]
            )
            end_indices, piece_ids = (
                np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
            )
            counts = self._use_counts[piece_ids]
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(counts) // _HITS_PER_CHECK)) + 1
            )
            for batch in (
                np.split(np.arange(len(piece_ids)), split_points)
                if len(piece_ids)
                else ()
            ):
                postings = self._uses[
                    expand_ranges(self._first_use[piece_ids[batch]], counts[batch])
                ]
                yield np.repeat(start + end_indices[batch] + 1, counts[batch]), postings

    def _likely_starts(
        self,
        text: str,
        chars: np.ndarray,
        offsets: np.ndarray,
        word_boundaries: np.ndarray | None,
    ) -> dict[tuple[int, int], set[int]]:
        """Return candidate start offsets per (row, item), from hits whose span is within its edit distance limit.

        Short items, if there are any, must also start and end on ``word_boundaries``.
        """
        char_classes = (chars % _LETTER_CLASSES).astype(np.uint8)
        starts = defaultdict(set)
        for hit_end, postings in self._piece_hits(text):
            item, end_in_item, span, end_in_span, length, max_edits = postings.T
            window_start, mask_offset = (
                hit_end - end_in_span - max_edits,
                span * _LETTER_CLASSES,
            )
            steps = range((length + 2 * max_edits).max())
            bitmasks = (
                self._span_bits[
                    mask_offset + char_classes.take(window_start + step, mode="clip")
                ]
                for step in steps
            )
            is_candidate = (
                min_substring_distance(bitmasks, length.astype(np.uint64)) <= max_edits
            )
            item_start = hit_end - end_in_item
            if word_boundaries is not None:
                is_candidate &= ~self._short[item] | word_boundaries.take(
                    [item_start, item_start + self._lengths[item]], mode="clip"
                ).all(axis=0)
            rows = np.searchsorted(offsets, hit_end[is_candidate]) - 1
            for row, item_index, start in np.array(
                [rows, item[is_candidate], item_start[is_candidate]]
            ).T.tolist():
                starts[row, item_index].add(start)
        return starts


def _split_into_spans(length: int, n_pieces: int) -> list[list[tuple[int, int]]]:
    """Split an item into roughly equal pieces and group them evenly into spans that fit a machine word."""
    bounds = (i * length // n_pieces for i in range(n_pieces + 1))
    # If a piece matches exactly then so does its prefix, so long pieces can be truncated to one machine word.
    pieces = [(start, min(end, start + _WORD_BITS)) for start, end in pairwise(bounds)]
    n_spans = -(-n_pieces // max(1, _WORD_BITS // -(-length // n_pieces)))
    return [
        pieces[first:last]
        for first, last in pairwise(i * n_pieces // n_spans for i in range(n_spans + 1))
    ]


def _letter_class_bitmasks(span: str) -> np.ndarray:
    """Build position bitmasks per letter class. Letters in a class compare equal, which can only lower a distance."""
    bitmasks = [0] * _LETTER_CLASSES
    for position, char in enumerate(span):
        bitmasks[ord(char) % _LETTER_CLASSES] |= 1 << position
    return np.array(bitmasks, np.uint64)


def _min_edit_distance(pattern: str, regions: set[str]) -> int:
    bitmasks = position_bitmasks(pattern)
    return min(
        int(min_substring_distance(map(bitmasks.get, region, repeat(0)), len(pattern)))
        for region in regions
    )
