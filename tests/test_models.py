"""Tests that evaluate the models on held-out hires. All employee records are synthetic."""

from collections import defaultdict
from math import isfinite
from random import Random

import numpy as np
import pytest

from hireloom.plans.codes import flag_miscoded_hires, predict_missing_departments
from hireloom.plans.common_sql import (
    DATED_HIRES_OF_KNOWN_DEPARTMENTS,
    KNOWN_DEPARTMENT,
    KNOWN_JOB,
)
from hireloom.plans.forecasts import forecast_quarterly_hires
from hireloom.plans.peer_groups import cluster_departments_by_job_mix
from tests import odd_rows
from tests.builders import write_tables
from tests.comparison import assert_matches_sql, collect_sorted_rows, run_sql


@pytest.fixture
def tables(request, data_root, odd_tables, empty_tables):
    return {"odd": odd_tables, "empty": empty_tables}.get(request.param) or str(
        data_root / request.param
    )


def write_hiring_tables(folder, hires):
    lookup_rows = [(i, f"Label {i}") for i in range(100)]
    return write_tables(
        folder, hired_employees=hires, departments=lookup_rows, jobs=lookup_rows
    )


def make_clustered_hires(count):
    """Generate hires for 12 departments in three clusters (department ID modulo 3), with five jobs per cluster."""
    rng = Random(1)
    departments = rng.choices(range(12), k=count)
    return [
        (
            hire_id,
            "Ana",
            f"2021-{rng.randint(1, 12):02d}-01",
            department,
            department % 3 * 5 + rng.randrange(5),
        )
        for hire_id, department in enumerate(departments)
    ]


@pytest.mark.parametrize(
    ("tables", "limit"),
    [("sf0.001", 1.0), ("sf0.01", 1.0), ("sf0.1", 0.8)],
    indirect=["tables"],
)
def test_forecasts_outperform_seasonal_naive_baseline(spark, tables, limit):
    rows = forecast_quarterly_hires(spark, tables).collect()
    absolute_error = sum(abs(row.forecast_hires - row.actual_hires) for row in rows)
    assert absolute_error <= limit * sum(
        abs(row.previous_year_hires - row.actual_hires) for row in rows
    )


@pytest.mark.parametrize("tables", ["odd", "empty"], indirect=True)
def test_forecasts_cover_all_departments_with_history(spark, tables):
    query = f"""
        SELECT department_id, q AS hire_quarter,
            count(*) FILTER (hire_year = 2021 AND h.hire_quarter = q) AS actual_hires,
            count(*) FILTER (hire_year = 2020 AND h.hire_quarter = q) AS previous_year_hires
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS q FROM {DATED_HIRES_OF_KNOWN_DEPARTMENTS}) h
        GROUP BY ALL HAVING min(hire_year) < 2021"""
    forecasts_df = forecast_quarterly_hires(spark, tables)
    assert_matches_sql(forecasts_df.drop("forecast_hires"), tables, query)
    assert all(
        isfinite(row.forecast_hires) and row.forecast_hires >= 0
        for row in forecasts_df.collect()
    )


def test_forecast_extrapolates_trend_without_target_year_leakage(spark, tmp_path):
    years = [2018] * 10 + [2019] * 20 + [2020] * 30 + [2021] * 7 + [2022] * 500
    hires = [
        (hire_id, "Ana", f"{year}-05-01", 1, 1) for hire_id, year in enumerate(years)
    ]
    forecasts_df = forecast_quarterly_hires(
        spark, write_hiring_tables(tmp_path, [*hires, (-1, "Bo", "1970-01-01", 2, 1)])
    )
    assert [row[-1] for row in collect_sorted_rows(forecasts_df)] == pytest.approx(
        [0, 40, 0, 0, 0, 0, 0, 0], abs=0.02
    )


def test_forecast_uses_all_prior_years(spark, tmp_path):
    hires = [
        (year * 100 + n, "Ana", f"{year}-05-01", 1, 1)
        for year in range(2014, 2022)
        for n in range(40)
    ]
    hires += [(n, "Bo", "2015-05-01", 2, 1) for n in range(8)]
    forecasts_df = forecast_quarterly_hires(
        spark, write_hiring_tables(tmp_path, hires), year=2022
    ).filter("hire_quarter = 2")
    (_, steady_forecast), (_, inactive_forecast) = collect_sorted_rows(
        forecasts_df, "department_id", "forecast_hires"
    )
    assert steady_forecast == pytest.approx(40, abs=1) and 0.1 < inactive_forecast < 1


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd", "empty"], indirect=True)
def test_department_accuracy_is_comparable_to_per_job_mode_baseline(spark, tables):
    row_kind_query = f"""
        SELECT id, if({KNOWN_DEPARTMENT}, 'test', 'fill') AS row_kind, department_id
        FROM hired_employees WHERE row_kind = 'fill' OR id % 5 = 0"""
    baseline_query = f"""
        WITH training AS (FROM hired_employees WHERE {KNOWN_DEPARTMENT} AND id % 5 <> 0),
        by_job AS (
            SELECT job_id, department_id AS guess FROM training GROUP BY 1, 2
            QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY count(*) DESC, department_id) = 1),
        overall AS (SELECT department_id FROM training GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
        SELECT count(*) FROM hired_employees LEFT JOIN by_job USING (job_id)
        WHERE id % 5 = 0 AND department_id = coalesce(guess, (FROM overall))"""
    predictions_df = predict_missing_departments(spark, tables)
    rows = predictions_df.collect()
    assert_matches_sql(
        predictions_df.select("id", "row_kind", "department_id"), tables, row_kind_query
    )
    assert all(
        row.predicted_department_id is not None and 0 <= row.confidence <= 1
        for row in rows
    )
    _, [(baseline_correct,)] = run_sql(tables, baseline_query)
    assert (
        sum(row.predicted_department_id == row.department_id for row in rows)
        >= 0.9 * baseline_correct
    )


def test_department_prediction_has_no_label_leakage(spark, tmp_path):
    hires = make_clustered_hires(300)
    relabeled_hires = [
        (*hire[:3], hire[3] if hire[0] % 5 else 50, hire[4]) for hire in hires
    ]
    original_predictions, relabeled_predictions = (
        collect_sorted_rows(
            predict_missing_departments(
                spark, write_hiring_tables(tmp_path / name, rows)
            ).drop("department_id")
        )
        for name, rows in {"as_stored": hires, "altered": relabeled_hires[::-1]}.items()
    )
    assert original_predictions == relabeled_predictions


def test_predictions_are_null_without_training_data(spark, tmp_path):
    tables = write_hiring_tables(
        tmp_path, [(5, "Ana", None, 1, 1), (6, "Bo", None, None, 1)]
    )
    assert collect_sorted_rows(predict_missing_departments(spark, tables)) == [
        (5, "test", 1, None, 0),
        (6, "fill", None, None, 0),
    ]


def test_flags_only_injected_miscoded_hires(spark, tmp_path):
    miscoded_hires = [
        (10_000 + i, "Bo", "2021-06-01", i, (i + 1) % 3 * 5) for i in range(8)
    ]
    rare_valid_hires = [(20_000, "Cy", "2021-06-01", 1, 99)]
    tables = write_hiring_tables(
        tmp_path, make_clustered_hires(4000) + miscoded_hires + rare_valid_hires
    )
    flagged = flag_miscoded_hires(spark, tables, top=20).collect()

    assert [row.suspect_rank for row in flagged] == list(range(1, 9))
    assert {row.id for row in flagged} == {hire[0] for hire in miscoded_hires}
    assert all(row.least_usual == "department_and_job" for row in flagged)
    assert all(row.usual_department_id % 3 == row.job_id // 5 for row in flagged)
    assert flag_miscoded_hires(spark, tables, top=3).collect() == flagged[:3]


def test_ranks_all_flagged_hires_by_default(spark, tmp_path):
    miscoded_hires = [
        (-1 - i, "Bo", "2021-06-01", i % 12, (i + 1) % 3 * 5 + i % 5)
        for i in range(1200)
    ]
    flagged = flag_miscoded_hires(
        spark,
        write_hiring_tables(tmp_path, make_clustered_hires(30_000) + miscoded_hires),
    ).collect()
    assert [row.suspect_rank for row in flagged] == list(range(1, 1201))
    assert {row.id for row in flagged} == {hire[0] for hire in miscoded_hires}


def test_flags_hire_dated_after_department_closed(spark, tmp_path):
    closed_dept_hires = [
        (10_000 + i, "Bo", "2018-05-01" if i else "2021-05-01", 50, 50)
        for i in range(400)
    ]
    flagged = flag_miscoded_hires(
        spark,
        write_hiring_tables(tmp_path, make_clustered_hires(4000) + closed_dept_hires),
    ).collect()
    assert [(row.id, row.least_usual.endswith("_date")) for row in flagged] == [
        (10_000, True)
    ]


def test_most_corrupted_sample_hires_rank_in_top_five_percent(
    spark, sample_tables, tmp_path
):
    rng = Random(2)
    tables = {
        name: run_sql(sample_tables, f"FROM {name}")[1]
        for name in ("departments", "jobs", "hired_employees")
    }
    hires = tables["hired_employees"]
    corrupted_indices = rng.sample(range(len(hires)), 200)
    for i in corrupted_indices:
        column_index = rng.choice([3, 4])
        hires[i] = (
            *hires[i][:column_index],
            rng.choice(hires)[column_index],
            *hires[i][column_index + 1 :],
        )
    flagged_df = flag_miscoded_hires(
        spark, write_tables(tmp_path, **tables), top=len(hires) // 20
    )
    assert (
        len(
            {row.id for row in flagged_df.collect()}
            & {hires[i][0] for i in corrupted_indices}
        )
        > 120
    )


@pytest.mark.parametrize("tables", ["odd", "empty"], indirect=True)
def test_flags_only_hires_with_known_codes(spark, tables):
    flagged = flag_miscoded_hires(spark, tables).collect()
    assert len({row.id for row in flagged}) == len(flagged)
    assert all(row.department_id in dict(odd_rows.DEPARTMENTS) for row in flagged)
    assert all(row.job_id in dict(odd_rows.JOBS) for row in flagged)


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "empty"], indirect=True)
def test_departments_are_assigned_to_nearest_centroid(spark, tables):
    query = f"""
        SELECT department_id, dense_rank() OVER (ORDER BY job_id), count(*)
        FROM hired_employees WHERE {KNOWN_DEPARTMENT} AND {KNOWN_JOB} GROUP BY department_id, job_id"""
    job_counts = run_sql(tables, query)[1]
    count_vectors = defaultdict(lambda: np.zeros(len(job_counts) + 1))
    for department, job_index, hire_count in job_counts:
        count_vectors[department][job_index] = hire_count

    rows = cluster_departments_by_job_mix(spark, tables).collect()
    assert {row.department_id: row.hires for row in rows} == {
        key: vector.sum() for key, vector in count_vectors.items()
    }
    members = defaultdict(dict)
    for row in rows:
        members[row.cluster_id][row.department_id] = (
            count_vectors[row.department_id] / row.hires
        )
    centroids = {
        cluster: np.mean(list(vectors.values()), axis=0)
        for cluster, vectors in members.items()
    }
    assert len(centroids) == min(8, len(rows))
    for row in rows:
        vector = members[row.cluster_id][row.department_id]
        assert row.cluster_id == min(members[row.cluster_id])
        assert row.centre_distance == pytest.approx(
            np.linalg.norm(vector - centroids[row.cluster_id]), abs=1e-9
        )
        assert all(
            np.linalg.norm(vector - centroid) >= row.centre_distance - 1e-9
            for centroid in centroids.values()
        )


def test_clustering_groups_departments_with_shared_jobs(spark, tmp_path):
    clusters_df = cluster_departments_by_job_mix(
        spark, write_hiring_tables(tmp_path, make_clustered_hires(1000)), clusters=3
    )
    assert collect_sorted_rows(clusters_df, "department_id", "cluster_id") == [
        (department, department % 3) for department in range(12)
    ]


def test_identical_job_distributions_share_one_cluster(spark, tmp_path):
    dept_job_pairs = [(1, 1), (1, 2), (1, 2), *[(2, 1), (2, 2), (2, 2)] * 3, (3, 1)]
    tables = write_hiring_tables(
        tmp_path,
        [(hire_id, "Ana", None, *pair) for hire_id, pair in enumerate(dept_job_pairs)],
    )
    assert collect_sorted_rows(cluster_departments_by_job_mix(spark, tables)) == [
        (1, 3, 1, 0),
        (2, 9, 1, 0),
        (3, 1, 3, 0),
    ]
