"""Tests for lenient timestamp parsing and date standardization in manual uploads. All test data is synthetic."""

from datetime import datetime

import pytest

from hireloom.operators.hires import (
    add_lenient_hire_time,
    add_hire_time,
    normalize_dates_to_iso,
)
from hireloom.plans.repairs import UPLOAD_QUARANTINE, standardize_upload_dates
from hireloom.sinks.warehouse import Warehouse
from tests.builders import UPLOADED_AT, read_files, write_tables
from tests.comparison import collect_sorted_rows

COMMON_DATE_FORMATS = {
    " EPOCH ": "1970-01-01",
    "2021-7-4": "2021-07-04",
    "2021/07/4 9:05": "2021-07-04 09:05",
    "7/4/2021 9:05:07 pm": "2021-07-04 21:05:07",
    "7/4/2021 12:30 AM UTC": "2021-07-04 00:30",
    "20210704 12:30 PM+05": "2021-07-04 12:30",
    "jUL 4, 2021 10:00:00.25 -0530": "2021-07-04 10:00:00.25",
    "2021-03-14t02:30z": "2021-03-14 02:30",
    "2021-12-31T24:00:00.0+15:59": "2022-01-01",
    "0001-01-01": "0001-01-01",
    **dict.fromkeys(
        [
            "2021",
            "0000-01-01",
            "2021-02-29",
            "13/1/2021",
            "Foo 4, 2021",
            "202107041",
            "2021-07-04Z",
        ]
    ),
    **dict.fromkeys(
        [
            "7/4/2021T10:00",
            "Jul 4, 2021T10:00",
            "2021-07-04 24:01",
            "2021-07-04 13:00 PM",
            "epoch 1:00",
        ]
    ),
    **dict.fromkeys(
        [
            "2021-07-04 1:60",
            "2021-07-04 1:00:60",
            "2021-07-04 1:00+16",
            "2021-07-04 1:00  Z",
        ]
    ),
    **dict.fromkeys(
        ["2021-07-04 1:00.5", "2021-07-04\n", "9999-12-31 24:00", "", None]
    ),
}


def test_parses_common_timestamp_formats(spark):
    raw_df = spark.createDataFrame(
        [(text, text) for text in COMMON_DATE_FORMATS],
        "written string, datetime string",
    )
    expected = {
        text: iso_text and datetime.fromisoformat(iso_text)
        for text, iso_text in COMMON_DATE_FORMATS.items()
    }
    assert (
        dict(collect_sorted_rows(add_lenient_hire_time(raw_df), "written", "hire_time"))
        == expected
    )
    assert (
        dict(
            collect_sorted_rows(
                add_hire_time(normalize_dates_to_iso(raw_df)), "written", "hire_time"
            )
        )
        == expected
    )


def test_upload_records_are_standardized_or_quarantined(spark, tmp_path):
    csv_content = (
        b'1,"Bo, Jr",7/4/2021 9:05 PM,1,2\n2,Cy,NA\nx,Di,2021-01-01\n4,Ed,soon,1,1\n'
    )
    uploads = [
        ("a/hired_employees.csv", UPLOADED_AT, csv_content),
        ("b/hired_employees.csv", UPLOADED_AT, b"5,Zo\xeb"),
    ]
    source = write_tables(tmp_path / "in", hand_uploads=uploads)
    outcomes_df = standardize_upload_dates(
        spark, source, str(tmp_path / "out"), str(tmp_path / "log")
    )
    assert collect_sorted_rows(outcomes_df.drop("object_key")) == [
        (1, "standardized", datetime(2021, 7, 4, 21, 5)),
        (2, "missing", None),
        (3, "bad", None),
        (4, "unreadable", None),
    ]
    assert read_files(tmp_path / "out") == {
        "a/hired_employees.csv": b'1,"Bo, Jr",2021-07-04 21:05:00,1,2\n2,Cy,,,\n'
    }
    quarantine_df = Warehouse(spark, str(tmp_path / "log")).read(UPLOAD_QUARANTINE)
    assert collect_sorted_rows(
        quarantine_df, "record_no", "id_text", "datetime_text"
    ) == [(3, "x", "2021-01-01"), (4, "4", "soon")]
