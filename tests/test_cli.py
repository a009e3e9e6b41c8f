"""Tests for the command-line interface."""

from datetime import date

from hireloom.cli import build_parser, jobs, main
from tests.builders import make_hires_csv, read_json_records, write_files


def test_import_then_report_then_export(spark, tmp_path, capsys):
    files = {
        "departments.csv": "1,Sales\n",
        "jobs.csv": "1,Cook\n",
        "hired_employees.csv": make_hires_csv([1, 2]),
    }
    source = write_files(tmp_path / "in", files)
    tables = str(tmp_path / "tables")

    assert main(["import_csv_folder", source, "--target", tables]) == 0
    assert (
        main(
            [
                "hires_by_quarter",
                tables,
                "--year",
                "2021",
                "--strict",
                "--save",
                str(tmp_path / "saved"),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "export_table_json",
                tables,
                "--names",
                "jobs",
                "--output",
                str(tmp_path / "json"),
            ]
        )
        == 0
    )

    assert "Sales" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "saved")).collect() == [
        ("Sales", "Cook", 0, 2, 0, 0, 1)
    ]
    assert read_json_records(tmp_path / "json/jobs") == [{"id": 1, "title": "Cook"}]


def test_unknown_table_prints_error_and_returns_nonzero_exit_code(
    spark, odd_tables, capsys
):
    assert main(["scan_table", odd_tables, "--name", "JOBS"]) == 1
    assert "table 'JOBS' not found" in capsys.readouterr().err


def test_options_are_parsed_as_job_parameter_types(monkeypatch):
    # Dummy username for this test.
    monkeypatch.setenv("HIRELOOM_DB_USER", "loader")
    parser = build_parser()
    database = parser.parse_args(
        ["import_into_database", "in", "--database", "jdbc:example"]
    ).database
    assert (database.url, database.properties["user"]) == ("jdbc:example", "loader")
    trend_args = parser.parse_args(
        ["department_hiring_trend", "tables", "--first-month", "2020-01-01"]
    )
    assert trend_args.first_month == date(2020, 1, 1)


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in jobs())
