"""Tests for suffix sorting with hash-based comparisons and the byte-level substring deduplication that uses it."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.llm import suffix_dedup, suffix_sort
from hireloom.llm.suffix_dedup import remove_repeated_bytes
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.samples import (
    documents,
    make_overlapping_documents,
    random_text,
    with_clashing_columns,
)


def brute_force_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, len(text), list(map(tuple, spans.tolist())), np.frombuffer(
            text, np.uint8
        )[~duplicate_mask].tobytes()


def assert_suffixes_sorted(text, groups, **kwargs):
    starts = np.arange(len(text))
    order, lcp = suffix_sort.sort_suffixes(
        text, starts, np.full(len(text), len(text)), groups, **kwargs
    )
    assert order.tolist() == sorted(
        starts, key=lambda start: (groups[start], text[start:])
    )
    for rank, start in enumerate(order):
        same_group = rank > 0 and groups[rank] == groups[rank - 1]
        assert lcp[rank] == (
            len(commonprefix([text[order[rank - 1] :], text[start:]]))
            if same_group
            else -1
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\0a\xff"), max_size=70).map(bytes), st.integers(1, 70)
)
def test_sorts_suffixes_in_lexicographic_byte_order(text, group_size):
    assert_suffixes_sorted(text, np.arange(len(text)) // group_size)


def test_retries_sort_on_hash_collision(monkeypatch):
    attempts, mergesort = [], suffix_sort._mergesort
    monkeypatch.setattr(
        suffix_sort, "_mergesort", lambda *args: attempts.append(1) or mergesort(*args)
    )
    for seed in range(5):
        assert_suffixes_sorted(
            bytes(random.Random(seed).choices(b"abcd", k=40)), np.zeros(40), modulus=251
        )
    assert len(attempts) > 5


@pytest.mark.parametrize(
    ("length", "segments_per_slice"), [(1, 4096), (12, 4096), (60, 4096), (60, 8)]
)
def test_matches_brute_force(spark, as_on_large_data, length, segments_per_slice):
    rows = make_overlapping_documents(length, 100)
    result = remove_repeated_bytes(documents(spark, rows), length, segments_per_slice)
    assert collect_sorted_rows(result) == sort_rows(brute_force_dedup(rows, length))


@pytest.mark.parametrize("segments_per_slice", [4096, 16])
def test_handles_many_near_duplicates_of_one_document(
    spark, monkeypatch, segments_per_slice
):
    monkeypatch.setattr(suffix_dedup, "_WINDOWS_PER_SCAN", 500)
    rng = random.Random(3)
    original, rows = random_text(rng, 200), []
    for doc_id in range(60):
        chars = list(original)
        for pos in rng.sample(range(0, len(chars), 40), 7):
            chars[pos] = "#"
        rows.append((doc_id, "".join(chars)))
    rows += [
        (70, "ab" * 200),
        (71, "xyz" * 134 + "x"),
        (72, "q" * 401),
        (73, "start " + "tick tock " * 900 + "stop"),
    ]
    result = remove_repeated_bytes(documents(spark, rows), 400, segments_per_slice)
    assert collect_sorted_rows(result) == sort_rows(brute_force_dedup(rows, 400))


def test_detects_duplicate_of_exactly_minimum_length_in_long_document(spark):
    text = random.Random(4).randbytes(1_500_000).hex()
    rows = [
        (1, text),
        (2, f"<{text[-400:]}>"),
        (3, f"<{text[65_400:65_799]}>"),
        (4, text[:200]),
        (5, text[200:400]),
    ]
    result = remove_repeated_bytes(documents(spark, rows))
    assert collect_sorted_rows(result.filter("size(spans) > 0"), "doc_id", "spans") == [
        (1, [(2_999_600, 3_000_000)]),
        (2, [(1, 401)]),
    ]


def test_handles_adjacent_nested_and_mid_character_spans(spark):
    rows = [
        (1, "abcdefUVWXYZ"),
        (2, "abcdef-UVWXYZ"),
        (3, "é12345ä"),
        (4, "ũ12345ö"),
        (5, "<mnopqrstuv>"),
    ]
    rows += [(6, "mnopqrstuv"), (7, "(opqrst)")]
    assert collect_sorted_rows(
        remove_repeated_bytes(documents(spark, rows), 6)
    ) == sort_rows(brute_force_dedup(rows, 6))


def test_limits_arrow_batch_size_for_python_tasks(spark, monkeypatch):
    batch_count = spark.sparkContext.accumulator(0)
    oversized_count = spark.sparkContext.accumulator(0)

    def track_batch(batch):
        batch_count.add(1)
        oversized_count.add(int(batch.nbytes > 3_000_000))
        return batch

    def with_batch_tracking(func):
        return lambda batches, **kwargs: func(map(track_batch, batches), **kwargs)

    for name in ("_find_segments", "_cut_segments", "_sort_buckets"):
        monkeypatch.setattr(
            suffix_dedup, name, with_batch_tracking(getattr(suffix_dedup, name))
        )
    rng = random.Random(5)
    footer = rng.randbytes(250).hex()
    rows = [
        (doc_id, rng.randbytes(50_000).hex() + chr(doc_id + 32) + footer)
        for doc_id in range(80)
    ]
    result = remove_repeated_bytes(documents(spark, rows).coalesce(1))
    assert collect_sorted_rows(result, "spans") == [([(100_001, 100_501)],)] * 80
    assert batch_count.value > 0
    assert oversized_count.value == 0


def test_span_removal_plan_has_no_python_udfs(spark, capsys):
    remove_repeated_bytes(documents(spark, [(1, "once and once more")]), 4).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan
    assert "EvalPython" not in plan
    assert "MapInArrow" not in plan


@pytest.mark.parametrize("chosen", [None, "16m"])
def test_preserves_session_arrow_batch_size_config(spark, configure, chosen):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure({config_key: chosen} if chosen else {})
    remove_repeated_bytes(documents(spark, [(1, "once and once more")]), 4)
    assert spark.conf.get(config_key, None) == chosen


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "twice the same row"),
        (1, "twice the same row"),
        (1, "other words here"),
        (None, "the same row!"),
    ]
    rows += [(None, None), (2, "")]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert collect_sorted_rows(remove_repeated_bytes(docs_df, 9)) == sort_rows(
        brute_force_dedup(rows, 9)
    )
    assert remove_repeated_bytes(docs_df.limit(0)).collect() == []
