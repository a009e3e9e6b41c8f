"""Tests for CSV folder imports. The input files are synthetic, and some are intentionally malformed."""

import os
from collections import Counter
from random import Random

import pytest

from hireloom.operators import keys, sparse_join
from hireloom.operators.batch_rule import validate_delivery
from hireloom.plans import imports, imports_sql
from hireloom.schema import BIGINT, HIRING_TABLES, TEXT, TableSpec, build_schema
from hireloom.sinks.warehouse import Warehouse
from hireloom.sources.delivery import read_data_files
from tests import brute_force, odd_rows
from tests.builders import make_hires_csv, write_files, write_packed
from tests.comparison import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.failures import Stopped, fail_first_task_attempts, stopping_before_commit


def stored_rows(spark, target):
    warehouse = Warehouse(spark, str(target))
    return {
        spec.name: collect_sorted_rows(warehouse.read(spec.name))
        for spec in HIRING_TABLES
    }


def expected_rows(files, batch_size=1000):
    return {
        name: sort_rows(rows)
        for name, rows in brute_force.load(files, batch_size)[0].items()
    }


def test_import_reports_file_status_and_matches_sequential_import(spark, tmp_path):
    report_df = imports.import_csv_folder(
        spark, write_files(tmp_path / "in", odd_rows.FILES), str(tmp_path / "out")
    )
    outcomes = {row.object_key: row[2:] for row in report_df.collect()}

    duplicate_error = "record 1500: repeated hired_employees id 1"
    assert outcomes["h/1/hired_employees.csv"] == (
        "partial",
        2500,
        1000,
        1,
        duplicate_error,
    )
    assert outcomes["h/2/hired_employees.csv"] == ("loaded", 2000, 2000, 2, None)
    assert outcomes["b/departments.csv"] == (
        "rejected",
        2,
        0,
        0,
        "record 1: repeated departments label Sales",
    )
    assert outcomes["header/jobs.csv"] == ("rejected", 2, 0, 0, "record 1: malformed")
    assert outcomes["latin/jobs.csv"] == ("unreadable", 0, 0, 0, "invalid_utf8")
    assert outcomes["empty/jobs.csv"] == ("loaded", 0, 0, 0, None)
    assert outcomes["Jobs.csv"] == ("unknown_table", 0, 0, 0, "unknown_table")
    assert "jobs.CSV" not in outcomes
    assert stored_rows(spark, tmp_path / "out") == expected_rows(odd_rows.FILES)


def test_full_reload_is_atomic(spark, tmp_path):
    old_files = {
        "jobs.csv": "1,Old\n",
        "departments.csv": "1,Old\n",
        "hired_employees.csv": make_hires_csv([1]),
    }
    new_files = {"jobs.csv": "2,New\n"}
    target = str(tmp_path / "out")
    source = write_files(tmp_path / "new", new_files)
    imports.import_csv_folder(spark, write_files(tmp_path / "old", old_files), target)

    with pytest.raises(FileNotFoundError):
        imports.import_csv_folder(spark, str(tmp_path / "missing"), target)
    with stopping_before_commit(), pytest.raises(Stopped):
        imports.import_csv_folder(spark, source, target)
    assert stored_rows(spark, target) == expected_rows(old_files)

    assert collect_sorted_rows(
        imports.import_and_dump_tables(spark, source, target)
    ) == [("jobs", 2, "New", None, None, None)]
    assert stored_rows(spark, target) == expected_rows(new_files)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, odd_tables, tmp_path):
    with fail_first_task_attempts():
        imports.import_csv_folder(spark, odd_tables, str(tmp_path))
    assert stored_rows(spark, tmp_path) == expected_rows(odd_rows.FILES)


def test_empty_folder_creates_empty_tables_with_expected_schemas(spark, tmp_path):
    assert imports.import_csv_folder(
        spark, write_files(tmp_path / "in", {}), str(tmp_path / "out")
    ).isEmpty()
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    assert all(
        warehouse.read(spec.name).schema == spec.schema for spec in HIRING_TABLES
    )


def test_import_supports_custom_table_specs(spark, tmp_path):
    sites_spec = TableSpec(
        "sites", build_schema(code=TEXT, desks=BIGINT, id=BIGINT), label="code"
    )
    source = write_files(
        tmp_path / "in",
        {"sites.csv": "N,10,1\nS,,2\nE,5,3\nN,7,4\n", "jobs.csv": "1,Cook\n"},
    )
    report_df = imports.import_csv_folder(
        spark, source, str(tmp_path / "out"), batch_size=2, specs=[sites_spec]
    )
    assert collect_sorted_rows(report_df, "object_key", "status") == [
        ("jobs.csv", "unknown_table"),
        ("sites.csv", "partial"),
    ]
    assert collect_sorted_rows(
        Warehouse(spark, str(tmp_path / "out")).read("sites")
    ) == [("N", 10, 1), ("S", None, 2)]


def test_file_import_stops_at_first_invalid_or_duplicate_record(spark, tmp_path):
    ids_by_file = {
        "a": [1, 2, 3, "", "x"],
        "b": [4, 5, "x", "", 6],
        "c": [7, 8, 7, "x"],
        "d": ["", 9, 9],
    }
    source = write_packed(
        tmp_path,
        {
            f"{name}/hired_employees.csv": make_hires_csv(ids)
            for name, ids in ids_by_file.items()
        },
    )
    assert collect_sorted_rows(
        imports.import_csv_folder(spark, source, batch_size=2),
        "rows_read",
        "rows_loaded",
        "error",
    ) == [
        (3, 0, "record 1: null_id"),
        (4, 2, "record 3: repeated hired_employees id 7"),
        (5, 2, "record 3: malformed"),
        (5, 2, "record 4: null_id"),
    ]


def make_overlapping_files(seed):
    """Generate small files with random key overlaps, a chain of cascading conflicts, and one ID shared by many files."""
    rng, files = Random(seed), {}
    for i in range(120):
        ids = [
            rng.choices([rng.randint(1, 700), "x", 0], [60, 1, 2])[0]
            for _ in range(rng.randint(0, 9))
        ]
        files[f"{rng.random()}/hired_employees.csv"] = make_hires_csv(ids)
        files[f"chain/{i:03d}/hired_employees.csv"] = make_hires_csv(
            [1000 + i, 1001 + i]
        )
        lookup_lines = [
            f"{rng.randint(1, 300)},{rng.choice(['', rng.randint(1, 200)])}\n"
            for _ in range(4)
        ]
        files[f"{rng.random()}/{rng.choice(['jobs', 'departments'])}.csv"] = "".join(
            lookup_lines
        )
    return files


@pytest.mark.parametrize(
    ("seed", "claims_per_task"), [(1, 1_000_000), (2, 400), (3, 150)]
)
def test_key_conflict_resolution_matches_sequential_import(
    spark, tmp_path, seed, claims_per_task
):
    files = make_overlapping_files(seed)
    delivery_df = read_data_files(spark, write_packed(tmp_path, files))
    result = validate_delivery(
        delivery_df, batch_size=2, claims_per_task=claims_per_task
    )
    assert (
        dict(collect_sorted_rows(result.report(), "object_key", "rows_loaded"))
        == brute_force.load(files, 2)[1]
    )
    assert (
        dict(
            collect_sorted_rows(
                result.report().dropna(subset="error"), "object_key", "error"
            )
        )
        == brute_force.load(files, 2)[2]
    )
    assert {
        name: collect_sorted_rows(df) for name, df in result.tables().items()
    } == expected_rows(files, 2)


def test_long_conflict_chains_and_reversed_copies_match_sequential_import(
    spark, tmp_path
):
    files = {
        "a/hired_employees.csv": make_hires_csv(range(-9, 0)),
        "b/hired_employees.csv": make_hires_csv(range(-1, -10, -1)),
    }
    for i in range(150):
        files[f"{i:03d}/long/hired_employees.csv"] = make_hires_csv([i, i + 1])
        files[f"{i:03d}/short/hired_employees.csv"] = make_hires_csv(
            [1000 + i, 1010 + i]
        )
    files["070/wide/hired_employees.csv"] = make_hires_csv(
        [*range(149, 70, -1), 2, *range(3, 60)]
    )
    result = validate_delivery(
        read_data_files(spark, write_packed(tmp_path, files)),
        batch_size=9,
        claims_per_task=70,
    )
    _, rows_loaded, errors = brute_force.load(files, 9)
    expected = sort_rows(
        (key, count, errors.get(key)) for key, count in rows_loaded.items()
    )
    assert (
        collect_sorted_rows(result.report(), "object_key", "rows_loaded", "error")
        == expected
    )


def test_conflicts_with_stored_keys_match_single_run_import(spark, tmp_path):
    files = make_overlapping_files(4)
    earlier_files = {key: content for key, content in files.items() if key < "0.4"}
    later_files = {
        key: content for key, content in files.items() if key not in earlier_files
    }
    rows = brute_force.load(earlier_files, 2)[0]
    stored = {
        spec.name: spark.createDataFrame(rows[spec.name], spec.schema)
        for spec in HIRING_TABLES
    }
    delivery_df = read_data_files(spark, write_packed(tmp_path, later_files))
    report_df = validate_delivery(
        delivery_df, stored=stored, batch_size=2, claims_per_task=300
    ).report()
    single_run_counts = brute_force.load(files, 2)[1]
    assert dict(collect_sorted_rows(report_df, "object_key", "rows_loaded")) == {
        key: single_run_counts[key] for key in later_files
    }


def test_each_record_is_loaded_or_quarantined_exactly_once(spark, tmp_path):
    files = {
        "a/jobs.csv": "1,Cook\n1,Porter\n2,Porter\n3,Cook\n3,Usher\nx,Guard\n,Clerk\n4,\n5,\n",
        "b/jobs.csv": b"6,R\xe9gie\n",
    }
    source = write_files(tmp_path / "in", files)
    target = str(tmp_path / "out")
    imports.import_with_quarantine(spark, source, target)
    verdicts_df = imports.import_with_quarantine(spark, source, target)

    warehouse = Warehouse(spark, target)
    assert Counter(row.verdict for row in verdicts_df.collect())["loaded"] == 4
    assert collect_sorted_rows(warehouse.read("jobs")) == [
        (1, "Cook"),
        (2, "Porter"),
        (4, None),
        (5, None),
    ]
    assert collect_sorted_rows(
        warehouse.read(imports.QUARANTINE),
        "record_no",
        "id_text",
        "title_text",
        "verdict",
    ) == [
        (2, "1", "Porter", "repeated_id"),
        (4, "3", "Cook", "repeated_label"),
        (5, "3", "Usher", "repeated_id"),
        (6, "x", "Guard", "malformed"),
        (7, None, "Clerk", "null_id"),
    ]
    assert collect_sorted_rows(warehouse.read(imports.UNREADABLE_FILES)) == [
        ("b/jobs.csv", "jobs", "invalid_utf8")
    ]


@pytest.mark.usefixtures("as_on_large_data")
@pytest.mark.parametrize(("broadcast_words", "passes"), [(1000, 6), (0, 10)])
def test_quarantines_invalid_records_with_expected_scan_count(
    spark, tmp_path, monkeypatch, staged_scans, broadcast_words, passes
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", broadcast_words)
    monkeypatch.setattr(sparse_join, "MAX_BROADCAST_ROWS", 0)
    files = odd_rows.FILES | {
        "sound/hired_employees.csv": make_hires_csv(range(10_000, 15_000))
    }
    source = write_packed(tmp_path / "in", files)
    target = str(tmp_path / "out")
    verdicts_df = imports.import_with_quarantine(spark, source, target)
    verdicts_df.write.parquet(str(tmp_path / "verdicts"))
    # Candidate selection takes two scans. The three tables and the verdicts take one each, or two with a join prefilter.
    assert staged_scans.count("records") == passes
    assert_matches_sql(verdicts_df, source, imports_sql.RECORD_VERDICTS)

    warehouse = Warehouse(spark, target)
    loaded = collect_sorted_rows(
        verdicts_df.filter("verdict = 'loaded'"), "table_name", "id"
    )
    assert (
        sort_rows(
            (name, row[0])
            for name, rows in stored_rows(spark, target).items()
            for row in rows
        )
        == loaded
    )
    audit_columns = ("object_key", "record_no", "verdict")
    rejected = collect_sorted_rows(
        verdicts_df.filter("verdict <> 'loaded'"), *audit_columns
    )
    assert (
        collect_sorted_rows(warehouse.read(imports.QUARANTINE), *audit_columns)
        == rejected
    )
    assert warehouse.read(imports.UNREADABLE_FILES).count() == 3
    report_df = warehouse.read(imports.LOAD_REPORT)
    assert {key for (key,) in collect_sorted_rows(report_df, "object_key")} == set(
        filter(brute_force.table_of, files)
    )
    assert report_df.groupBy().sum("rows_read", "rows_loaded").first() == (
        len(loaded) + len(rejected),
        len(loaded),
    )


def test_incremental_import_processes_each_file_exactly_once(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"m/jobs.csv": "1,Cook\n", "n/jobs.csv": "x\n"}
    )
    target = str(tmp_path / "out")
    imports.import_new_files(spark, source, target, backfill_until=None)
    write_files(
        tmp_path / "in",
        {
            "a/jobs.csv": "2,Cook\n",
            "b/jobs.csv": "1,Usher\n",
            "c/jobs.csv": "2,Usher\n",
        },
    )
    write_files(tmp_path / "in", {"n/jobs.csv": "9,Mended in place\n"})

    with stopping_before_commit(), pytest.raises(Stopped):
        imports.import_new_files(spark, source, target)
    processed_files = collect_sorted_rows(
        imports.import_new_files(spark, source, target),
        "object_key",
        "run_no",
        "rows_loaded",
    )
    version = Warehouse(spark, target).version
    imports.import_new_files(spark, source, target)

    assert [
        (key[0], run_no, rows_loaded) for key, run_no, rows_loaded in processed_files
    ] == [
        ("a", 2, 0),
        ("b", 2, 0),
        ("c", 2, 1),
        ("m", 1, 1),
        ("n", 1, 0),
    ]
    assert stored_rows(spark, target)["jobs"] == [(1, "Cook"), (2, "Usher")]
    assert Warehouse(spark, target).version == version


def test_incremental_import_resumes_after_full_reload(spark, tmp_path):
    source = write_files(tmp_path / "in", {"z/jobs.csv": "1,Cook\n"})
    target = str(tmp_path / "out")
    imports.import_csv_folder(spark, source, target)
    write_files(tmp_path / "in", {"a/jobs.csv": "2,Usher\n"})
    os.utime(tmp_path / "in/a/jobs.csv", (0, 0))
    expected = [("a/jobs.csv", 2, "jobs", 1), ("z/jobs.csv", 1, "jobs", 1)]
    assert (
        collect_sorted_rows(imports.import_new_files(spark, source, target)) == expected
    )
