"""Tests for the files and tables written by export jobs."""

import pytest

from hireloom.errors import TableNotFoundError
from hireloom.plans import exports
from hireloom.plans.duplicates import (
    DEDUPLICATED_HIRES,
    deduplicate_hires,
    merge_label_variants,
)
from hireloom.plans.quality import find_lookup_label_variants, report_reconciliation
from hireloom.plans.reports import hires_by_quarter
from hireloom.sinks.warehouse import Warehouse
from tests import brute_force, odd_rows
from tests.builders import read_files, read_json_records, write_files, write_tables
from tests.comparison import sort_rows, collect_sorted_rows


def test_json_export_escapes_only_required_characters(spark, tmp_path):
    tables = write_tables(
        tmp_path / "tables", jobs=[(2**63 - 1, 'é😀\u2028/"\\\n\x1f'), (2, None)]
    )
    json_df = exports.export_table_json(spark, tables, str(tmp_path / "out"), ["jobs"])
    assert collect_sorted_rows(json_df, "id", "json_record") == [
        (2, '{"id":2,"title":null}'),
        (2**63 - 1, '{"id":9223372036854775807,"title":"é😀\u2028/\\"\\\\\\n\\u001F"}'),
    ]
    assert len(read_json_records(tmp_path / "out/jobs")) == 2


@pytest.mark.parametrize("name", ["JOBS", "nope", "jobs; x", "job*", "../jobs", ""])
def test_unknown_table_raises_and_exports_nothing(spark, odd_tables, tmp_path, name):
    with pytest.raises(TableNotFoundError):
        exports.export_table_json(
            spark, odd_tables, str(tmp_path / "out"), ["jobs", name]
        )
    assert not (tmp_path / "out").exists()


def test_backup_writes_multiple_importable_files(spark, odd_tables, tmp_path):
    exports.backup_and_restore_csv(
        spark, odd_tables, str(tmp_path / "backup"), records_per_file=500
    )
    files = read_files(tmp_path / "backup")
    assert [brute_force.table_of(key) for key in files].count("hired_employees") == 3
    assert {row[0] for row in brute_force.load(files)[0]["hired_employees"]} == {
        row[0] for row in odd_rows.hires()
    }


def test_restore_fails_on_corrupt_backup(spark, tmp_path):
    # Simulate a file truncated inside a quoted field.
    backup_dir = write_files(tmp_path, {"jobs/1/jobs.csv": '1,Cook\n2,"Por'})
    with pytest.raises(
        Exception, match="damaged backup file jobs/1/jobs.csv: unclosed_quote"
    ):
        exports.restore_backup(spark, backup_dir).collect()


def test_facts_and_excluded_hires_reconcile_after_rerun(spark, odd_tables, tmp_path):
    exports.publish_hire_facts(spark, odd_tables, str(tmp_path))
    facts_df = exports.publish_hire_facts(spark, odd_tables, str(tmp_path))
    excluded_df = Warehouse(spark, str(tmp_path)).read(exports.EXCLUDED_HIRES)
    assert sort_rows(
        collect_sorted_rows(facts_df, "id") + collect_sorted_rows(excluded_df, "id")
    ) == sort_rows(row[:1] for row in odd_rows.hires())
    assert excluded_df.select("reason").dropna().distinct().count() == 6
    assert all("/hire_year=" in file for file in facts_df.inputFiles())
    assert (
        exports.export_quarter_report_from_facts(spark, str(tmp_path)).collect()
        == hires_by_quarter(spark, odd_tables).collect()
    )


@pytest.mark.usefixtures("as_on_large_data")
def test_roster_is_sorted_by_company_position_across_files(spark, data_root, tmp_path):
    roster_df = exports.export_seniority_roster(
        spark, str(data_root / "sf0.1"), str(tmp_path / "roster")
    )
    positions = [
        record["company_position"] for record in read_json_records(tmp_path / "roster")
    ]
    assert positions == list(range(1, roster_df.count() + 1))
    assert len(roster_df.inputFiles()) > 1


def test_dedup_writes_remaining_hires_unchanged(spark, odd_tables, tmp_path):
    removed_ids = {
        row.id for row in deduplicate_hires(spark, odd_tables, str(tmp_path)).collect()
    }
    remaining_rows = collect_sorted_rows(
        Warehouse(spark, str(tmp_path)).read(DEDUPLICATED_HIRES)
    )
    assert removed_ids
    assert remaining_rows == sort_rows(
        row for row in odd_rows.hires() if row[0] not in removed_ids
    )


def test_label_merge_removes_variants_and_preserves_hire_counts(
    spark, odd_tables, tmp_path
):
    merge_label_variants(spark, odd_tables, str(tmp_path))
    assert find_lookup_label_variants(spark, str(tmp_path)).isEmpty()
    assert collect_sorted_rows(
        report_reconciliation(spark, str(tmp_path))
    ) == collect_sorted_rows(report_reconciliation(spark, odd_tables))
