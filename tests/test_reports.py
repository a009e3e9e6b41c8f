"""Tests for the standard reports, using synthetic hires with manually verified results."""

import pytest

from hireloom.errors import UnreadableDateError
from hireloom.plans.imports import (
    files_to_departments_above_mean,
    files_to_quarter_report,
)
from hireloom.plans.reports import departments_above_mean, hires_by_quarter
from tests import brute_force
from tests.builders import read_json_records, write_files, write_tables

FILES = {
    "departments.csv": "1,Sales\n2,engineering\n3,Legal\n4,\n5,\n6,Archive\n",
    "jobs.csv": '1,Analyst\n2,"Manager, Senior"\n',
    "hired_employees.csv": """
1,Ana,2021-01-01T00:00:00Z,1,1
2,Bo,2021-03-31T23:59:59Z,1,1
3,Cy,2021-04-01T00:30:00+02:00,1,1
4,Di,2021-12-31T23:30:00-05:00,1,2
5,,2021-07-01T08:00:00Z,2,1
6,Ed,2021-08-01T08:00:00Z,2,
7,Fay,2021-09-01T08:00:00Z,2,99
8,Gus,2021-05-05T10:00:00Z,3,2
9,Hal,2021-10-05T10:00:00Z,3,2
10,Ivy,2021-02-02T10:00:00Z,4,1
11,Jo,2021-11-02T10:00:00Z,5,1
12,Kit,2020-12-31T23:59:59Z,6,1
13,Lu,2022-01-01T00:00:00Z,3,1
14,Max,,3,1
15,NA,2021-06-01T10:00:00Z,,1
16,Oz,2021-06-01T10:00:00Z,99,1
""",
}

EXPECTED_BY_QUARTER = [
    {"department": "engineering", "job": "Analyst", "q1": 0, "q2": 0, "q3": 1, "q4": 0},
    {
        "department": "Legal",
        "job": "Manager, Senior",
        "q1": 0,
        "q2": 1,
        "q3": 0,
        "q4": 1,
    },
    {"department": "Sales", "job": "Analyst", "q1": 2, "q2": 1, "q3": 0, "q4": 0},
    {
        "department": "Sales",
        "job": "Manager, Senior",
        "q1": 0,
        "q2": 0,
        "q3": 0,
        "q4": 1,
    },
    {"department": None, "job": "Analyst", "q1": 1, "q2": 0, "q3": 0, "q4": 1},
]

EXPECTED_ABOVE_MEAN = [
    {"department_id": 1, "department_name": "Sales", "total_hired": 4},
    {"department_id": 2, "department_name": "engineering", "total_hired": 3},
]


@pytest.fixture
def tables(tmp_path):
    return write_tables(tmp_path / "tables", **brute_force.load(FILES)[0])


@pytest.mark.usefixtures("as_on_large_data")
@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (hires_by_quarter, EXPECTED_BY_QUARTER),
        (departments_above_mean, EXPECTED_ABOVE_MEAN),
    ],
)
def test_reports_are_written_and_numbered_in_order(
    spark, configure, tables, tmp_path, zone, job, expected
):
    configure({"spark.sql.session.timeZone": zone})
    report_df = job(spark, tables, str(tmp_path / "report"))
    assert read_json_records(tmp_path / "report") == expected
    assert [row.asDict() for row in report_df.collect()] == [
        {**record, "row_position": position}
        for position, record in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (files_to_quarter_report, EXPECTED_BY_QUARTER),
        (files_to_departments_above_mean, EXPECTED_ABOVE_MEAN),
    ],
)
def test_builds_report_from_files_end_to_end(spark, tmp_path, job, expected):
    job(
        spark,
        write_files(tmp_path / "in", FILES),
        str(tmp_path / "tables"),
        str(tmp_path / "report"),
    )
    assert read_json_records(tmp_path / "report") == expected
    assert hires_by_quarter(spark, str(tmp_path / "tables")).count() == len(
        EXPECTED_BY_QUARTER
    )


@pytest.mark.parametrize(("year", "quarter_rows"), [(2020, 1), (2019, 0)])
def test_above_mean_report_is_empty_for_zero_or_one_department(
    spark, tables, year, quarter_rows
):
    assert hires_by_quarter(spark, tables, year=year).count() == quarter_rows
    assert departments_above_mean(spark, tables, year=year).isEmpty()


@pytest.mark.parametrize("job", [hires_by_quarter, departments_above_mean])
@pytest.mark.parametrize("links", [(1, 1), (None, None)])
def test_strict_mode_fails_on_unparseable_date_in_any_row(
    spark, tables, tmp_path, job, links
):
    row_count = job(spark, tables, strict=True).count()
    write_tables(tmp_path / "tables", hired_employees=[(17, "Pia", "junk", *links)])
    assert job(spark, tables).count() == row_count
    with pytest.raises(UnreadableDateError, match="unreadable hire date: junk"):
        job(spark, tables, strict=True)


def test_report_does_not_overwrite_existing_output(spark, tables, tmp_path):
    write_files(tmp_path / "report", {"notes.txt": "keep"})
    with pytest.raises(FileExistsError):
        hires_by_quarter(spark, tables, str(tmp_path / "report"))
    assert (tmp_path / "report/notes.txt").read_text() == "keep"


def test_hand_typed_date_parsing_is_opt_in(spark, tables, tmp_path):
    date_strings = [
        "7/4/2021",
        " 20210704",
        "Jul 4, 2021",
        "2020-12-31 24:00:00",
        "2021-12-31T24:00:00",
        "epoch",
    ]
    write_tables(
        tmp_path / "tables",
        hired_employees=[
            (20 + n, "Pia", text, 6, 1) for n, text in enumerate(date_strings)
        ],
    )
    hires_by_quarter(spark, tables, str(tmp_path / "iso"))
    hires_by_quarter(spark, tables, str(tmp_path / "all"), strict=True, hand_typed=True)
    archive_row = {
        "department": "Archive",
        "job": "Analyst",
        "q1": 1,
        "q2": 0,
        "q3": 3,
        "q4": 0,
    }
    assert read_json_records(tmp_path / "iso") == EXPECTED_BY_QUARTER
    assert read_json_records(tmp_path / "all") == [archive_row, *EXPECTED_BY_QUARTER]
