"""Tests for sliding-window deduplication of words and lines."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hireloom.llm import windows
from hireloom.llm.line_dedup import remove_repeated_lines
from hireloom.llm.substring_dedup import remove_repeated_passages
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    documents,
    make_overlapping_documents,
    random_text,
    with_clashing_columns,
)

OPERATORS = [remove_repeated_passages, remove_repeated_lines]


def reference_window_dedup(units_by_id, width):
    seen, deduplicated = set(), {}
    for doc_id, units in sorted(units_by_id.items()):
        duplicate_indices = set()
        for start in range(len(units) - width + 1):
            window = tuple(units[start : start + width])
            if window in seen:
                duplicate_indices.update(range(start, start + width))
            seen.add(window)
        deduplicated[doc_id] = [
            unit for i, unit in enumerate(units) if i not in duplicate_indices
        ]
    return deduplicated


def test_rolling_hashes_match_polynomial_definition():
    values = np.random.default_rng(0).integers(0, 2**64, 30, np.uint64)
    expected = [
        sum(int(v) * 77**power for power, v in enumerate(values[i : i + 5])) % 2**64
        for i in range(26)
    ]
    assert windows.rolling_hashes(values, 5, 77).tolist() == expected
    assert not len(windows.rolling_hashes(values[:3], 5, 77))


@pytest.mark.parametrize(
    ("width", "chunk_bytes"), [(1, 300), (5, 300), (5, 10**6), (20, 2000)]
)
def test_passage_dedup_matches_brute_force(
    spark, as_on_large_data, monkeypatch, width, chunk_bytes
):
    monkeypatch.setattr(windows, "TEXT_BYTES_PER_CHUNK", chunk_bytes)
    monkeypatch.setattr(windows, "TEXT_BYTES_PER_BUCKET", 70)
    rows = make_overlapping_documents(
        width, 120, separators=(" ", " ", "\n", "\t ", "\x0b\x0c\r")
    )
    words = {doc_id: (text or "").split() for doc_id, text in rows}
    expected = reference_window_dedup(words, width)
    result = remove_repeated_passages(documents(spark, rows), width).collect()
    assert {row.doc_id: (row.text or "").split() for row in result} == expected
    for doc_id, _, report in result:
        assert (report.n_units, report.n_removed) == (
            len(words[doc_id]),
            len(words[doc_id]) - len(expected[doc_id]),
        )


@pytest.mark.parametrize(("fan_out", "relay_windows"), [(1, 40), (5, 10**6)])
def test_rebucketing_does_not_change_results(
    spark, as_on_large_data, monkeypatch, fan_out, relay_windows
):
    monkeypatch.setattr(windows, "TEXT_BYTES_PER_CHUNK", 300)
    monkeypatch.setattr(windows, "TEXT_BYTES_PER_BUCKET", 1000)
    monkeypatch.setattr(windows, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(windows, "WINDOWS_PER_RELAY_CHUNK", relay_windows)
    rows = make_overlapping_documents(fan_out, 120)
    expected = reference_window_dedup(
        {doc_id: (text or "").split() for doc_id, text in rows}, 5
    )
    result = remove_repeated_passages(documents(spark, rows), 5).collect()
    assert {row.doc_id: (row.text or "").split() for row in result} == expected


def test_rebucketing_forwards_frequent_passage_once_and_distributes_duplicates_evenly():
    passage = random_text(random.Random(1), 404).encode()
    num_copies = 400
    num_branches = 4
    chunks = (
        pa.record_batch({"rank": [rank], "variant": [0], "text": [passage]})
        for rank in range(num_copies)
    )
    partitioned_batches = [
        batch
        for chunk in chunks
        for batch in windows._partition_windows(
            [chunk], bytes.split, width=5, buckets=1
        )
    ]
    rebucketed_rows = pa.Table.from_batches(
        windows._rebucket_windows(partitioned_batches, buckets=1, branches=num_branches)
    ).to_pylist()
    for is_resolved, expected_total in ((False, 400), (True, 400 * (num_copies - 1))):
        sizes = [
            row["size"] for row in rebucketed_rows if row["settled"] == is_resolved
        ]
        assert (len(sizes), sum(sizes)) == (num_branches, expected_total) and max(
            sizes
        ) < 1.5 * expected_total / num_branches


def test_line_dedup_matches_brute_force(spark, as_on_large_data):
    rows = make_overlapping_documents(7, 150, separators=("\n", "\n", " \r\n", "\n\n"))
    lines = {
        doc_id: list(filter(None, map(str.strip, (text or "").split("\n"))))
        for doc_id, text in rows
    }
    result = remove_repeated_lines(documents(spark, rows)).collect()
    actual = {
        row.doc_id: list(filter(None, map(str.strip, (row.text or "").split("\n"))))
        for row in result
    }
    assert actual == reference_window_dedup(lines, 3) != lines


def test_merges_overlapping_line_windows_and_preserves_other_lines(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, " own \n\na\n\nb\r\nc\nd\n\nend\n"),
        (3, "a\nb\nx\nc\nd"),
        (4, "b\nc\nd"),
    ]
    result_df = remove_repeated_lines(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "text", "lines.ranges") == [
        (1, "a\nb\nc\nd", []),
        (2, " own \n\n\nend\n", [(1, 5)]),
        (3, "a\nb\nx\nc\nd", []),
        (4, "", [(0, 3)]),
    ]


def test_only_ascii_whitespace_separates_words(spark):
    rows = [(1, "a b"), (2, "a\u00a0b"), (3, "a\x1cb"), (4, "A b"), (5, "a\tb")]
    result_df = remove_repeated_passages(documents(spark, rows), 2)
    assert collect_sorted_rows(
        result_df.filter("passages.n_removed > 0"), "doc_id"
    ) == [(5,)]


def test_detects_duplicate_at_end_of_very_long_text(spark):
    text = random_text(random.Random(1), 700_000)
    suffix = " ".join(text.split()[-25:])
    result_df = remove_repeated_passages(documents(spark, [(2, text), (1, suffix)]))
    assert collect_sorted_rows(result_df, "doc_id", "passages.ranges") == [
        (1, []),
        (2, [(699_975, 700_000)]),
    ]


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_null_and_duplicate_ids(spark, operator):
    text_a = "a\nb\nc"
    text_b = "x\ny\nz"
    text_c = "p\nq\nr"
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (None, text_c),
        (6, text_a),
        (6, text_b),
        (7, None),
    ]
    result_df = operator(documents(spark, rows), 3, "report")
    actual = [
        (row.doc_id, row.text and row.text.split()) for row in result_df.collect()
    ]
    expected = [
        (5, text_a),
        (5, text_a),
        (None, ""),
        (None, text_c),
        (6, ""),
        (6, text_b),
        (7, None),
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, text and text.split()) for doc_id, text in expected), key=str
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_other_columns_and_handles_empty_input(spark, operator):
    docs_df = with_clashing_columns(documents(spark, [(1, "a\nb\nc"), (2, "a\nb\nc")]))
    result_df = operator(docs_df, 3, "report")
    assert collect_sorted_rows(result_df.drop("text", "report")) == collect_sorted_rows(
        docs_df.drop("text")
    )
    assert collect_sorted_rows(result_df, "doc_id", "report.n_removed") == [
        (1, 0),
        (2, 3),
    ]
    assert operator(docs_df.limit(0)).collect() == []
