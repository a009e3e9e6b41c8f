"""Tests that column expressions return the expected output for each input value."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from hireloom.functions.csv_text import quote_field, unquote
from hireloom.functions.dates import (
    detect_date_format,
    hire_time,
    parse_timestamp_by_format,
    zone_minutes,
)
from hireloom.functions.paths import csv_stem
from hireloom.functions.text import dictionary_sort_keys, folded
from hireloom.functions.values import null_if_marker, to_integer
from hireloom.schema import (
    BIGINT,
    TEXT,
    TIMESTAMP,
    TableSpec,
    build_schema,
    merge_column_types,
)


@pytest.fixture
def check(spark):
    def assert_expression_results(expression, expected):
        input_df = spark.createDataFrame([(text,) for text in expected], "text string")
        assert (
            dict(input_df.select("text", expression(col("text"))).collect()) == expected
        )

    return assert_expression_results


def test_hire_time_parses_local_time_ignoring_offset(check):
    valid = {
        "2021-12-31T23:30:00-05:00": datetime(2021, 12, 31, 23, 30),
        " 2021-07-04 ": datetime(2021, 7, 4),
        "2021-03-14 02:30:00.25Z": datetime(2021, 3, 14, 2, 30, 0, 250_000),
        "0001-01-02": datetime(1, 1, 2),
        "9999-12-31T23:59:59.999999": datetime.max,
    }
    invalid = [
        "2021",
        "2021-02-29",
        "0000-01-01",
        "2021-01-01T24:00:00",
        "2021-01-01T10:00",
        "2021-01-01Z",
        "",
    ]
    check(hire_time, valid | dict.fromkeys([*invalid, None]))


def test_zone_minutes(check):
    check(
        zone_minutes,
        {
            "2021-01-01 10:00:00-00:30 ": -30,
            "2021-01-01T10:00:00+05:45": 345,
            "2021-01-01": None,
        },
    )


def test_parses_nonstandard_date_formats(check):
    july_fourth = datetime(2021, 7, 4)
    expected = dict.fromkeys(
        ["7/4/2021", "07/04/2021", "20210704", "JUL 4, 2021", "2021-07-03 24:00:00"],
        july_fourth,
    )
    expected |= dict.fromkeys(
        ["13/1/2021", "20210229", "July 4, 2021", "Xyz 4, 2021", "2021-02-30T24:00:00"]
    )
    check(
        lambda text: parse_timestamp_by_format(text, detect_date_format(text)),
        expected | {"Epoch": datetime(1970, 1, 1)},
    )


def test_to_integer(check):
    valid = dict.fromkeys(["7", " 7 ", "+7", "007", "7.", "7.000", "0" * 40 + "7"], 7)
    int64_bounds = {str(value): value for value in (2**63 - 1, -(2**63))}
    invalid = dict.fromkeys(
        [str(2**63), "7.5", ".0", "1e3", "0x7", "7\n", "\t7", "7 7", "٧", "-", "", None]
    )
    check(to_integer, valid | int64_bounds | invalid)


def test_null_markers_match_exactly(check):
    check(
        null_if_marker,
        {
            "": None,
            "NA": None,
            "#N/A N/A": None,
            " NA": " NA",
            "Null": "Null",
            "none": "none",
        },
    )


def test_csv_stem(check):
    stems = {
        "a/jobs.csv": "jobs",
        "jobs.csv.csv": "jobs",
        "a.csv/jo.csvbs.csv": "jobs",
        ".csv": "",
    }
    check(csv_stem, stems | dict.fromkeys(["jobs.CSV", "jobs.csv.bak", "jobs.csv/"]))


def test_unquote(check):
    check(
        unquote, {'"a""b"c"d""e': 'a"bc"d""e', '""': "", '""""': '"', '"$1\\"': "$1\\"}
    )
    check(unquote, {unquoted: unquoted for unquoted in ['a"b"', ' "a"']})


def test_quote_unquote_round_trip(check):
    check(
        lambda text: unquote(quote_field(text)),
        {text: text for text in ["a", '"', '""', "a,b", ' "x" ', "\r\n", "\\"]},
    )


def test_folded_normalizes_case_and_spaces(check):
    check(
        folded,
        {
            "  ÉVA   Bo ": "éva bo",
            "a\t B": "a\t b",
            "\xa0a": "\xa0a",
            "   ": "",
            None: None,
        },
    )


def test_dictionary_order(spark):
    words = ["apple", "Apple", "Banana", "éclair", "Zebra", None]
    reversed_df = spark.createDataFrame(
        [(word,) for word in reversed(words)], "word string"
    )
    assert [
        row.word for row in reversed_df.orderBy(*dictionary_sort_keys("word")).collect()
    ] == words


@pytest.mark.parametrize(
    ("columns", "label"),
    [
        ({"code": BIGINT}, None),
        ({"id": TEXT}, None),
        ({"id": BIGINT, "at": TIMESTAMP}, None),
        ({"id": BIGINT}, "name"),
        ({"id": BIGINT, "fault": TEXT}, None),
    ],
)
def test_table_spec_rejects_schemas_unsupported_by_import(columns, label):
    with pytest.raises(ValueError, match="sites"):
        TableSpec("sites", build_schema(**columns), label)


def test_merge_column_types_rejects_conflicting_types():
    specs = [
        TableSpec("a", build_schema(id=BIGINT, code=TEXT)),
        TableSpec("b", build_schema(id=BIGINT, code=BIGINT)),
    ]
    with pytest.raises(ValueError, match="code"):
        merge_column_types(specs)
