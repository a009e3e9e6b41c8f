"""Tests for SimHash fingerprints, Hamming distance search and near-duplicate grouping."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from hireloom.llm.hamming import (
    Partitioning,
    allocate_thresholds,
    group_correlated_bits,
    find_near_duplicate_edges,
    choose_part_count,
)
from hireloom.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    documents,
    make_overlapping_documents,
    random_text,
    with_clashing_columns,
)


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_component_labels(ids, fingerprints, distance):
    fingerprints = np.array(fingerprints)
    labels = np.array(ids)
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= distance
    )
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def make_clustered_fingerprints(seed):
    """Generate fingerprints in three patterns: identical lower 32 bits, random walks and one dense cluster."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(32) << 32 for _ in range(300)]
    for _ in range(20):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(15):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            )
    fingerprints += [
        fingerprints[0]
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(400)
    ]
    return list(map(signed, fingerprints))


def test_allocates_minimum_cost_valid_thresholds():
    costs = np.random.default_rng(1).random((50, 3, 5)).cumsum(axis=2)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for cost_table, thresholds in zip(costs, allocate_thresholds(costs), strict=True):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: cost_table[range(3), np.add(allocation, 1)].sum(),
        )


def test_groups_correlated_bits_into_same_part():
    rng = np.random.default_rng(2)
    bits = (
        rng.random((2000, 2))[:, np.arange(64) % 2] + rng.random((2000, 64)) > 1
    ).astype(float)
    parts = group_correlated_bits(bits.T @ bits, len(bits), 2)
    assert sorted(map(sorted, parts)) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


def test_part_count_decreases_with_corpus_size():
    assert [choose_part_count(size, 2) for size in (0, 10**6, 10**10)] == [3, 3, 2]


def test_skips_part_where_fingerprint_has_hot_key(spark):
    rng = random.Random(3)
    skewed = [signed(rng.getrandbits(43) << 21) for _ in range(8000)]
    uniform = [signed(rng.getrandbits(64)) for _ in range(8000)]
    neighbour = skewed[0] ^ 1 << 30 ^ 1 << 60
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in (*skewed, *uniform, neighbour)], "fingerprint bigint"
    )
    partitioning = Partitioning.fit(fingerprints_df, 2)
    assert sorted(partitioning.parts[0]) == list(range(21))
    thresholds = allocate_thresholds(
        partitioning.costs(np.array([skewed[0], uniform[0]]))
    )
    assert thresholds[0, 0] == -1 and thresholds[1].tolist() == [0, 0, 0]
    edges = find_near_duplicate_edges(
        fingerprints_df, 2, rows_per_bucket=10**5
    ).collect()
    assert set(map(frozenset, edges)) == {frozenset([skewed[0], neighbour])}


@pytest.mark.parametrize(
    ("distance", "rows_per_bucket"), [(0, 2048), (1, 20), (2, 2048), (2, 20), (4, 2048)]
)
def test_fingerprint_groups_match_brute_force(
    spark, configure, as_on_large_data, distance, rows_per_bucket
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "150"})
    fingerprints = make_clustered_fingerprints(distance)
    fingerprints_df = spark.createDataFrame(
        list(enumerate(fingerprints)), "id bigint, fingerprint bigint"
    )
    grouped_df = group_fingerprints(
        fingerprints_df, col("id"), distance, rows_per_bucket
    )
    expected = reference_component_labels(
        range(len(fingerprints)), fingerprints, distance
    )
    assert collect_sorted_rows(grouped_df, "id", "leader") == list(enumerate(expected))


def test_document_groups_match_brute_force(spark):
    long_text = random_text(random.Random(4), 70_000)
    rows = sorted(
        [
            *make_overlapping_documents(4, 60, (" ", "\n\t")),
            (900, long_text),
            (901, long_text + " more"),
            (902, "ÉA B"),
            (903, "Éa\tb"),
        ]
    )
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    result = collect_sorted_rows(
        near_duplicate_groups(with_clashing_columns(documents(spark, rows)))
    )
    assert result == list(
        zip(
            ids,
            fingerprints,
            reference_component_labels(ids, fingerprints, 2),
            strict=True,
        )
    )
    assert {(901, 900), (903, 902)} <= {
        (doc_id, component) for doc_id, _, component in result
    }


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (3, "A b c"),
        (3, "A b c"),
        (3, "x y z"),
        (None, "p q"),
        (5, None),
        (6, ""),
        (7, "x y z"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "p q"),
        (3, "A b c"),
        (3, "x y z"),
        (5, None),
    ]


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
