"""Tests for benchmark contamination detection with approximate string matching."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.llm.decontamination import (
    ERROR_RATE,
    MIN_ITEM_LENGTH,
    PieceIndex,
    drop_contaminated,
    find_leaks,
)
from hireloom.llm.myers import min_substring_distance, position_bitmasks
from tests.comparison import collect_sorted_rows
from tests.llm.samples import documents, random_text, with_clashing_columns

# Synthetic benchmark question.
QUESTION = "Which river flows through the capital of the northern province, and why does it freeze?"


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def reference_edit_distance(pattern, text):
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_chars != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    bitmasks = position_bitmasks(pattern)
    assert min_substring_distance(
        (bitmasks.get(char, 0) for char in text), len(pattern)
    ) == reference_edit_distance(pattern, text)
    patterns = [pattern[:5], (pattern * 64)[:64]]
    columns = (
        np.array([position_bitmasks(p).get(char, 0) for p in patterns], np.uint64)
        for char in text
    )
    distances = min_substring_distance(
        columns, np.array(list(map(len, patterns)), np.uint64)
    )
    assert distances.tolist() == [reference_edit_distance(p, text) for p in patterns]


@pytest.mark.parametrize("error_rate", [0, 0.01, 0.1, 0.3])
def test_index_search_matches_brute_force(error_rate):
    rng = random.Random(5)
    items = [
        random_text(rng, rng.randint(7, 45)).replace(" ", "") for _ in range(8)
    ] + ["ab" * 20]
    texts = ["", items[0][:15], items[0][15:]]
    for item in items * 8:
        edited = apply_random_edits(
            rng, item, rng.randint(0, int(1.4 * error_rate * len(item)) + 1)
        )
        texts.append(
            (
                random_text(rng, rng.randint(0, 5))
                + edited
                + random_text(rng, rng.randint(0, 5))
            ).replace(" ", "")
        )
    index = PieceIndex(
        [(item_id, item.encode()) for item_id, item in enumerate(items)], error_rate, 1
    )
    for text, matches in zip(
        texts, index.search(text.encode() for text in texts), strict=True
    ):
        distances = [
            (item_id, reference_edit_distance(item, text))
            for item_id, item in enumerate(items)
        ]
        assert sorted(matches) == [
            (item_id, d)
            for item_id, d in distances
            if d <= int(error_rate * len(items[item_id]))
        ]


def test_short_items_require_exact_whole_word_matches():
    # The questions and their misspelled variants are synthetic.
    items = ["Who wrote Hamlet?", "谁写了哈姆雷特？", "art", "?!", ""]
    cases = [
        ("Who wrote Hamlet?", [0]),
        ("", []),
        ("Quiz: WHO  wrote\nHamlet, a work of art", [0, 2]),
        ("请问谁写了哈姆雷特这本书", [1]),
        ("Who wrote Hamlets? Who wrote Hamlot? Smart artists party?!", []),
        ("Who wrote", []),
        ("Hamlet", []),
    ]
    index = PieceIndex(
        [(item_id, item.encode()) for item_id, item in enumerate(items)],
        ERROR_RATE,
        MIN_ITEM_LENGTH,
    )
    matches = index.search(text.encode() for text, _ in cases)
    assert list(map(sorted, matches)) == [
        [(item_id, 0) for item_id in item_ids] for _, item_ids in cases
    ]


@pytest.mark.parametrize("item_bytes_per_block", [10**6, 120])
def test_finds_leaks_per_document(spark, item_bytes_per_block):
    rng = random.Random(6)
    other_item = random_text(rng, 15)
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (1, QUESTION + "s"),
        (None, other_item),
        (3, None),
        (4, "why"),
        (5, "?" * 40),
    ]
    rows = [
        (1, f"Quiz:\n{QUESTION.upper().replace(' ', '  ')}"),
        (2, QUESTION.replace("river", "rivr").replace("why", "how") + other_item),
        (2, "Which river flows through the town?"),
        (None, random_text(rng, 300_000) + QUESTION),
        *[(3, None), (4, ""), (5, other_item), (5, other_item)],
    ]
    result = find_leaks(
        documents(spark, rows),
        make_benchmark_df(spark, items),
        item_bytes_per_block=item_bytes_per_block,
    )
    actual = [(row.doc_id, list(map(tuple, row.leaks))) for row in result.collect()]
    expected = [
        (1, [(1, 0), (4, 0)]),
        (2, [(None, 0), (1, 4)]),
        (2, []),
        (None, [(1, 0), (4, 0)]),
        (3, []),
        (4, []),
    ]
    assert sorted(actual, key=str) == sorted(expected + [(5, [(None, 0)])] * 2, key=str)


def test_drop_contaminated_preserves_columns_and_handles_empty_inputs(spark):
    docs_df = with_clashing_columns(
        documents(spark, [(1, QUESTION), (2, "clean"), (3, None)])
    )
    benchmark_df = make_benchmark_df(spark, [(1, QUESTION)])
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(docs_df.filter("doc_id > 1"))
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df.limit(0))
    ) == collect_sorted_rows(docs_df)
    assert drop_contaminated(docs_df.limit(0), benchmark_df).collect() == []
