"""Tests for physical plan properties that determine whether jobs scale to large datasets."""

import re

import pytest

from hireloom.operators import sparse_join, tally
from hireloom.operators.batch_rule import validate_delivery
from hireloom.operators.keys import (
    MAX_ID_RANGES,
    prune_by_id_ranges,
    prune_by_id_buckets,
)
from hireloom.operators.records import parse_records, type_records
from hireloom.plans import (
    audits,
    audits_sql,
    breakdowns,
    quality,
    report_steps,
    timelines,
)
from hireloom.plans.reports import count_quarterly_hires
from hireloom.sinks.warehouse import open_target_warehouse
from hireloom.sources import large_files
from hireloom.sources.delivery import read_data_files
from hireloom.sources.tables import StoredTables
from hireloom.streaming.runner import write_sorted_copy
from tests.builders import make_hires_csv, write_packed
from tests.comparison import assert_matches_sql


@pytest.fixture
def final_plan(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )

    def explain(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.rsplit("\n+- == Initial Plan ==")[0]

    return explain


def find_hire_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "hired_employees" in line
    ]


def test_quarterly_report_prunes_columns_pushes_down_filter_and_parses_once(
    spark, sample_tables, final_plan
):
    tables = StoredTables(spark, sample_tables)
    plan = final_plan(
        count_quarterly_hires(tables.hires, tables.departments, tables.jobs)
    )
    (scan,) = find_hire_scans(plan)
    assert (
        "ReadSchema: struct<datetime:string,department_id:bigint,job_id:bigint>" in scan
    )
    assert "StringContains(datetime,2021-)" in scan
    assert plan.count("try_cast") == 1


def test_totals_above_mean_reuses_exchange_and_avoids_cross_join(
    spark, sample_tables, final_plan
):
    plan = final_plan(report_steps.totals_above_mean(spark, sample_tables))
    assert "ReusedExchange" in plan
    assert not re.search("NestedLoop|Cartesian", plan)


@pytest.mark.usefixtures("as_on_large_data")
@pytest.mark.parametrize(
    "job",
    [
        breakdowns.hiring_rollup,
        breakdowns.top_jobs_per_department,
        quality.idle_departments_and_jobs,
        quality.orphan_references,
        quality.report_reconciliation,
        timelines.daily_running_hires,
        timelines.hiring_waves,
    ],
)
def test_hires_are_scanned_once_and_aggregated_before_shuffle(
    spark, odd_tables, final_plan, job
):
    plan = final_plan(job(spark, odd_tables))
    (scan,) = find_hire_scans(plan)
    first_stage = plan[: plan.index(scan)].rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage
    assert not re.search("Python|Arrow|NestedLoop|Cartesian|SinglePartition", plan)


def collect_operator_metric(df, operator_prefix, metric):
    """Execute the DataFrame and return `metric` for each operator whose name starts with `operator_prefix`."""

    def walk_plan(node):
        name = node.nodeName()
        if name.startswith(operator_prefix):
            yield node.metrics().apply(metric).value()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            yield from walk_plan(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        for child_index in range(node.children().size()):
            yield from walk_plan(node.children().apply(child_index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def shuffled_rows(df):
    return collect_operator_metric(df, "Exchange", "shuffleRecordsWritten")


def test_large_packed_delivery_splits_and_shuffles_only_oversized_values(
    spark, tmp_path, configure, monkeypatch, final_plan
):
    configure({"spark.sql.files.maxPartitionBytes": "512"})
    monkeypatch.setattr(large_files, "LARGE_VALUE_BYTES", 10_000)
    monkeypatch.setattr(large_files, "RECORDS_PER_PART", 1000)
    files = {
        f"{i}/hired_employees.csv": make_hires_csv(range(50 if i else 7000))
        for i in range(100)
    }
    chunks_df = read_data_files(spark, write_packed(tmp_path, files))
    # Seven chunks of records, plus one for the trailing newline.
    assert shuffled_rows(chunks_df) == [8]
    plan = final_plan(
        type_records(parse_records(chunks_df)).filter("fault IS NOT NULL")
    )
    assert not re.search(
        "Python|Arrow|^[ +:-]*(Project|Filter|Generate)", plan, re.MULTILINE
    )
    assert plan.count("split(") == 1


def test_id_pruning_pushes_down_ranges_and_keeps_all_rows_for_scattered_ids(
    spark, odd_tables, final_plan
):
    hires_df = StoredTables(spark, odd_tables).hires
    pruned_df = prune_by_id_buckets(
        hires_df,
        spark.createDataFrame([(65_535,), (65_536,), (None,), (2**62,)], "id bigint"),
    )
    (scan,) = find_hire_scans(final_plan(pruned_df))
    assert "And(GreaterThanOrEqual(id,65535),LessThanOrEqual(id,65536))" in scan
    assert pruned_df.count() == 3
    assert (
        prune_by_id_buckets(
            hires_df, spark.range(0, (MAX_ID_RANGES + 1) << 40, 1 << 40)
        ).count()
        == hires_df.count()
    )


@pytest.mark.usefixtures("as_on_large_data")
@pytest.mark.parametrize(("broadcast_rows", "most_shuffled"), [(1000, 0), (0, 500)])
def test_records_from_valid_files_are_not_shuffled(
    spark, tmp_path, monkeypatch, broadcast_rows, most_shuffled
):
    monkeypatch.setattr(sparse_join, "MAX_BROADCAST_ROWS", broadcast_rows)
    files = {
        "a/hired_employees.csv": make_hires_csv(range(10_000)),
        "b/hired_employees.csv": make_hires_csv(["x"] * 100),
    }
    valid_df = validate_delivery(
        read_data_files(spark, write_packed(tmp_path, files)), batch_size=10
    ).kept_records()
    assert sum(shuffled_rows(valid_df)) <= most_shuffled
    assert valid_df.groupBy("object_key").count().collect() == [
        ("a/hired_employees.csv", 10_000)
    ]


def test_duplicate_file_and_placeholder_id_conflicts_resolve_in_one_task(
    spark, tmp_path, monkeypatch
):
    files = {
        f"copy {i}/hired_employees.csv": make_hires_csv(range(1, 20_001))
        for i in range(3)
    }
    files |= {
        f"placeholder {i}/hired_employees.csv": make_hires_csv([0] * 10_000)
        for i in range(3)
    }
    monkeypatch.setattr(
        "hireloom.operators.disputes._in_spans",
        lambda *_: pytest.fail("needed more than one task"),
    )
    result = validate_delivery(
        read_data_files(spark, write_packed(tmp_path, files)), claims_per_task=100
    )
    assert result.kept_records().groupBy("object_key").count().collect() == [
        ("copy 0/hired_employees.csv", 20_000)
    ]


def test_small_micro_batch_prunes_scan_of_stored_ids(spark):
    stored_df = write_sorted_copy(
        open_target_warehouse(spark, None),
        "ids",
        spark.range(1_000_000).selectExpr("id * 7 % 1000000 AS id"),
    )
    pruned_df = prune_by_id_ranges(
        stored_df,
        spark.createDataFrame([(3,), (None,), (500_000,), (999_999,)], "id bigint"),
    )
    assert sum(collect_operator_metric(pruned_df, "Scan", "numOutputRows")) <= 100_000
    assert sorted(row.id for row in pruned_df.collect()) == [3, 500_000, 999_999]


def test_profile_has_no_aggregate_in_parsing_stage(spark, odd_tables, final_plan):
    plan = final_plan(audits.raw_column_profile(spark, odd_tables))
    assert "Aggregate" not in plan[: plan.index("split(")].rpartition("Exchange")[2]


def test_profile_scales_partitions_with_input_size_and_shuffles_few_duplicates(
    spark, tmp_path, monkeypatch
):
    csv_content = make_hires_csv(range(10_000, 20_000))
    monkeypatch.setattr(tally, "BYTES_PER_TASK", len(csv_content) // 10)
    for num_copies in (1, 3):
        files = {f"{i}/hired_employees.csv": csv_content for i in range(num_copies)}
        profile_df = audits.raw_column_profile(
            spark, write_packed(tmp_path / str(num_copies), files)
        )
        assert (
            max(collect_operator_metric(profile_df, "Exchange", "numPartitions"))
            == 10 * num_copies + 1
        )
        assert max(shuffled_rows(profile_df)) <= 10_004 * num_copies


def test_profile_merges_value_counts_across_chunks(
    spark, odd_tables, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(tally, "BYTES_PER_CHUNK", 2000)
    assert_matches_sql(
        audits.raw_column_profile(spark, odd_tables),
        odd_tables,
        audits_sql.RAW_COLUMN_PROFILE,
    )
