"""Tests that sketch-based and sample-based estimates stay within their error bounds."""

from math import ceil, floor, sqrt

import pytest

from hireloom.plans import estimates
from hireloom.plans.common_sql import (
    DATED_HIRES_OF_KNOWN_DEPARTMENTS,
    DISTINCT_MESSAGES,
    hire_time_sql,
)
from tests import odd_rows
from tests.builders import write_tables
from tests.comparison import collect_sorted_rows, run_sql

pytestmark = pytest.mark.usefixtures("as_on_large_data")


@pytest.fixture(params=["large", "odd", "empty"])
def tables(request, data_root, odd_tables, empty_tables):
    return {
        "large": str(data_root / "sf0.1"),
        "odd": odd_tables,
        "empty": empty_tables,
    }[request.param]


def query_exact_rows(tables, query):
    return run_sql(tables, query)[1]


def test_approx_distinct_names_within_error_bounds(spark, tables):
    query = f"""
        SELECT department_id, hire_year, count(*), count(DISTINCT name) FROM {DATED_HIRES_OF_KNOWN_DEPARTMENTS}
        GROUP BY department_id, ROLLUP (hire_year)"""
    exact = {row[:3]: row[3] for row in query_exact_rows(tables, query)}
    approx = {
        row[:3]: row[3]
        for row in estimates.approx_distinct_names(spark, tables).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(
        abs(approx[key] - count) <= max(0.05 * count, 2) for key, count in exact.items()
    )


def test_approx_frequent_names_within_error_bounds(spark, tables):
    exact = dict(
        query_exact_rows(
            tables,
            "SELECT name, count(*) FROM hired_employees WHERE name IS NOT NULL GROUP BY ALL",
        )
    )
    total = sum(exact.values())
    approx = dict(estimates.approx_frequent_names(spark, tables).collect())
    assert {
        name for name, count in exact.items() if count >= total / 1000
    } <= approx.keys()
    assert all(
        exact[name] >= total / 2000 >= abs(estimate - exact[name])
        for name, estimate in approx.items()
    )


def test_approx_reporting_delay_within_error_bounds(spark, tables):
    query = f"""
        SELECT sender, list_sort(list(date_diff('microsecond', hire_time, received_at) / 3.6e9))
        FROM {hire_time_sql(DISTINCT_MESSAGES)} WHERE hire_time IS NOT NULL GROUP BY ALL"""
    exact = dict(query_exact_rows(tables, query))
    approx = estimates.approx_reporting_delay(spark, tables).collect()
    assert {row.sender: row.message_count for row in approx} == {
        sender: len(delays) for sender, delays in exact.items()
    }
    for sender, count, *quantiles in approx:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(floor((probability - 0.005) * count), 1)
            max_rank = min(ceil((probability + 0.005) * count), count)
            assert (
                exact[sender][min_rank - 1] <= estimate <= exact[sender][max_rank - 1]
            )


def test_id_screening_has_no_false_negatives(spark, tables):
    query = "SELECT DISTINCT id, id IN (SELECT id FROM hired_employees) FROM hire_feed WHERE id IS NOT NULL"
    exact = dict(query_exact_rows(tables, query))
    approx = dict(estimates.screen_incoming_ids(spark, tables).collect())
    false_positive_flags = [
        approx[hire_id] for hire_id, is_stored in exact.items() if not is_stored
    ]
    assert approx.keys() == exact.keys()
    assert all(approx[hire_id] for hire_id, is_stored in exact.items() if is_stored)
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_id_screening_reuses_saved_summary_without_hires_table(
    spark, odd_tables, tmp_path
):
    baseline = collect_sorted_rows(
        estimates.screen_incoming_ids(spark, odd_tables, str(tmp_path / "summary"))
    )
    feed_only = write_tables(tmp_path / "feed", hire_feed=odd_rows.feed())
    assert (
        collect_sorted_rows(
            estimates.screen_incoming_ids(
                spark, feed_only, str(tmp_path / "summary"), reuse=True
            )
        )
        == baseline
    )


def test_quarterly_hire_estimates_within_error_bounds(spark, tables):
    query = f"""
        SELECT department_id, hire_quarter, count(id)
        FROM (SELECT id AS department_id, unnest([1, 2, 3, 4]) AS hire_quarter, 2021 AS hire_year FROM departments)
        LEFT JOIN {DATED_HIRES_OF_KNOWN_DEPARTMENTS} USING (department_id, hire_quarter, hire_year) GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in query_exact_rows(tables, query)}
    approx = {
        row[:2]: row[2:]
        for row in estimates.estimate_quarterly_hires(spark, tables).collect()
    }
    assert approx.keys() == exact.keys()
    group_counts = [(exact[key], *approx[key]) for key in exact]
    for exact_count, sampled_count, estimated_count in [
        *group_counts,
        [sum(counts[i] for counts in group_counts) for i in range(3)],
    ]:
        assert sampled_count <= exact_count
        assert estimated_count == 10 * sampled_count
        assert abs(estimated_count - exact_count) <= 30 + 15 * sqrt(exact_count)


def test_sampling_depends_on_seed_not_row_order(spark, odd_tables, tmp_path):
    reordered = write_tables(
        tmp_path,
        hired_employees=odd_rows.hires()[::-1],
        departments=odd_rows.DEPARTMENTS,
    )
    baseline = collect_sorted_rows(
        estimates.estimate_quarterly_hires(spark, odd_tables, seed=1)
    )
    assert (
        collect_sorted_rows(
            estimates.estimate_quarterly_hires(spark, reordered, seed=1)
        )
        == baseline
    )
    assert (
        collect_sorted_rows(
            estimates.estimate_quarterly_hires(spark, odd_tables, seed=2)
        )
        != baseline
    )
