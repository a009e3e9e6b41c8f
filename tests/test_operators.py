"""Tests comparing generic operators with brute-force results, using low thresholds to exercise large-data code paths."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise, product
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from hireloom.operators import near_names, skew
from hireloom.operators.components import connected_components
from hireloom.operators.gaps import find_integer_gaps
from hireloom.operators.history import build_version_history
from hireloom.operators.keys import filter_duplicate_candidates
from hireloom.operators.quantiles import exact_time_percentiles
from hireloom.plans.duplicates import find_near_duplicates
from hireloom.schema import HIRES
from tests.comparison import sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_large_data")


def find_connected_components(edges):
    """Return the connected components as sets of nodes, excluding singletons."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        frozenset(component)
        for component in component_by_node.values()
        if len(component) > 1
    }


def test_hot_key_is_split_across_partitions_without_dropping_rows(spark):
    key = when(col("id") % 3 > 0, col("id") % 1000)
    df = spark.range(450_000).withColumn("key", key)
    joined_df = skew.add_group_summary(
        df, ["key"], F.min("id").alias("first"), spread_by=["id"]
    )

    hot_key_df = joined_df.withColumn("task", spark_partition_id()).filter(
        "key IS NULL"
    )
    partition_counts = (
        hot_key_df.groupBy("task", "group_size", "first").count().collect()
    )
    assert {(row.group_size, row.first) for row in partition_counts} == {(150_000, 0)}
    assert sum(row["count"] for row in partition_counts) == 150_000
    assert max(row["count"] for row in partition_counts) < 75_000
    assert joined_df.count() == 450_000


def test_skew_join_handles_hot_keys_beyond_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 3)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    df = spark.range(100).withColumn("key", col("id") % 6)
    lookup_df = spark.range(5).select(
        col("id").alias("key"), (col("id") * 10).alias("value")
    )
    expected = [(n, n % 6, n % 6 * 10 if n % 6 < 5 else None) for n in range(100)]
    assert (
        collect_sorted_rows(skew.join_skewed(df, lookup_df, ["key"], ["id"], "left"))
        == expected
    )


def test_candidates_are_duplicate_or_existing_ids_or_share_bucket_with_triplicate(
    spark,
):
    rng = Random(6)
    ids = [
        *range(-500, 500),
        *rng.choices(range(-500, 500), k=60),
        *[-(2**63), 2**63 - 1] * 2,
        *[2**40] * 3,
    ]
    rows = [("file", record_no, "a", key) for record_no, key in enumerate(ids)] + [
        ("other", 1, None, 7),
        ("other", 2, None, 8),
    ]
    existing_keys = [("a", 63), ("a", 9000), (None, 8)]
    records_df = spark.createDataFrame(
        rows, "object_key string, record_no long, kind string, id long"
    )
    candidates_df = filter_duplicate_candidates(
        records_df,
        ["kind"],
        spark.createDataFrame(existing_keys, "kind string, id long"),
    )

    key_counts = Counter([row[2:] for row in rows] + existing_keys)
    triplicate_buckets = {
        key >> 6 for (_, key), count in key_counts.items() if count > 2
    }
    expected = [
        row
        for row in rows
        if key_counts[row[2:]] > 1
        or (row[2] == "a" and row[3] >> 6 in triplicate_buckets)
    ]
    assert len(expected) < len(rows) / 3
    assert collect_sorted_rows(
        candidates_df, *records_df.columns, "is_taken"
    ) == sort_rows((*row, row[2:] in existing_keys) for row in expected)


@pytest.mark.parametrize(
    "values",
    [
        [5],
        [-1, 0],
        [
            -(2**63),
            -(2**63) + 2,
            -5,
            3,
            2**16 - 1,
            2**16,
            2**17 + 1,
            2**32,
            2**48 - 1,
            2**48 + 1,
            2**63 - 1,
        ],
    ],
)
def test_finds_gaps_across_block_boundaries(spark, values):
    expected = [
        (low + 1, high - 1, high - low - 1)
        for low, high in pairwise(values)
        if high - low > 1
    ]
    assert (
        collect_sorted_rows(
            find_integer_gaps(
                spark.createDataFrame([(value,) for value in values], "id bigint"), "id"
            )
        )
        == expected
    )


@pytest.mark.parametrize("edges_per_task", [10_000, 150])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_task):
    rng = Random(2)
    edges = [
        *pairwise(range(400)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (7, 7),
        (5000, 5000),
        (1, 0),
    ]
    edges += [(rng.randint(2000, 2400), rng.randint(2000, 2400)) for _ in range(200)]
    members = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "a long, b long")
    for node, component in connected_components(edges_df, edges_per_task).collect():
        members[component].add(node)
    assert set(map(frozenset, members.values())) == find_connected_components(edges)


def test_version_history_handles_keys_spanning_range_partitions(spark):
    rng = Random(3)
    events = [(1, time, "same") for time in range(300)] + [(1, 300, "changed at last")]
    events += [
        (rng.choice([2, 2, 2, 3, 4]), time, rng.choice(["a", "a", None]))
        for time in range(500)
    ]

    expected = []
    for key, key_events in groupby(sort_rows(events), lambda event: event[0]):
        starts = [next(run) for _, run in groupby(key_events, lambda event: event[2])]
        ends = [start[1] for start in starts[1:]] + [None]
        expected += [
            (key, n + 1, start[2], start[1], ends[n]) for n, start in enumerate(starts)
        ]
    df = spark.createDataFrame(events + events[::9], "key int, time int, value string")
    assert (
        collect_sorted_rows(build_version_history(df, "key", ["time"], ["value"]))
        == expected
    )


def test_percentiles_within_one_day_and_one_second(spark):
    rng, start = Random(4), datetime(2021, 3, 14, 2)
    spans_us = {"year": 10**13, "day": 10**10, "second": 10**6, "ties": 3, "alone": 1}
    times_by_key = {
        key: sorted(
            start + timedelta(microseconds=rng.randrange(span_us))
            for _ in range(min(span_us, 101))
        )
        for key, span_us in spans_us.items()
    }
    df = spark.createDataFrame(
        [(key, ts) for key in times_by_key for ts in times_by_key[key]],
        "key string, at timestamp_ntz",
    )
    percentiles = (1, 25, 50, 100)
    expected = [
        (key, len(times), p, times[ceil(p * len(times) / 100) - 1])
        for key, times in times_by_key.items()
        for p in percentiles
    ]
    assert collect_sorted_rows(
        exact_time_percentiles(df, ["key"], "at", percentiles)
    ) == sort_rows(expected)


def is_one_edit_apart(a, b):
    def get_deletion_variants(text):
        return [text[:i] + text[i + 1 :] for i in range(len(text))]

    within_one_substitution = (
        len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    )
    return (
        within_one_substitution
        or a in get_deletion_variants(b)
        or b in get_deletion_variants(a)
    )


def test_near_duplicates_match_all_pairs_comparison(spark):
    rng, start = Random(5), datetime(2021, 1, 1)
    employees = [
        (
            hire_id,
            "".join(rng.choices("aé😀", k=rng.randint(1, 6))),
            rng.randint(0, 500),
            rng.randint(1, 2),
        )
        for hire_id in range(900)
    ]
    candidate_pairs = [
        (a, b)
        for a in employees
        for b in employees
        if a[3] == b[3] and abs(a[2] - b[2]) <= 7
    ]
    edges = [(a[0], b[0]) for a, b in candidate_pairs if is_one_edit_apart(a[1], b[1])]
    hires = [
        (hire_id, name, str(start + timedelta(day)), 1, job)
        for hire_id, name, day, job in employees
    ]
    expected = [
        (hire_id, min(group), len(group))
        for group in find_connected_components(edges)
        for hire_id in group
    ]
    assert collect_sorted_rows(
        find_near_duplicates(spark.createDataFrame(hires, HIRES.schema))
    ) == sort_rows(expected)


def test_names_sharing_only_prefix_or_suffix_are_not_candidates(spark):
    words = [letter * 6 for letter in "abcdefghijklmnopqrst"]
    day = datetime(2021, 5, 5).date()
    names = ["aaaaaa aaaxaa", *map(" ".join, product(words, words))]
    rows = [(hire_id, 1, name, day) for hire_id, name in enumerate(names)]
    hires_df = spark.createDataFrame(
        rows, "id long, job_id long, name string, day date"
    )
    candidates_df = near_names.find_candidates(hires_df, ["job_id"], 7)
    assert collect_sorted_rows(candidates_df, "node") == [(0,), (1,)]
    assert collect_sorted_rows(candidates_df, "gaps") == [([21],), ([21],)]
    assert collect_sorted_rows(
        near_names.link_candidates(candidates_df, ["job_id"], 7)
    ) == [(1, 0)]


@pytest.mark.parametrize(
    ("setting", "value"),
    [("MAX_BLOCK_PATTERNS", 2500), ("PATTERNS_PER_SORT", 100), ("_HASH_BASE", 1)],
)
def test_oversized_blocks_small_batches_and_hash_collisions_preserve_matches(
    spark, configure, monkeypatch, setting, value
):
    monkeypatch.setattr(near_names, setting, value)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "23"})
    rng, start = Random(6), datetime(1969, 10, 1)

    def make_random_name():
        return rng.choice(["", "", "x" * 61]) + "".join(
            rng.choices("a\0é😀", k=rng.randint(1, 5))
        )

    records = [
        (make_random_name(), rng.randint(0, 200), rng.choice([1, 1, 1, 2, 3]))
        for _ in range(600)
    ]
    employees = [
        (hire_id, *record) for hire_id, record in enumerate(records + records[::20])
    ]
    candidate_pairs = [
        (a, b)
        for a in employees
        for b in employees
        if a[3] == b[3] and abs(a[2] - b[2]) <= 7
    ]
    edges = [(a[0], b[0]) for a, b in candidate_pairs if is_one_edit_apart(a[1], b[1])]
    hires = [
        (hire_id, name, str(start + timedelta(day)), 1, job)
        for hire_id, name, day, job in employees
    ]
    expected = [
        (hire_id, min(group), len(group))
        for group in find_connected_components(edges)
        for hire_id in group
    ]
    assert collect_sorted_rows(
        find_near_duplicates(spark.createDataFrame(hires, HIRES.schema))
    ) == sort_rows(expected)
