"""Tests for listing, reading and parsing deliveries. The files are synthetic, and most are intentionally malformed."""

import os
from datetime import datetime
from random import Random

import pytest
from pyspark.errors import PythonException

from hireloom.errors import AmbiguousDeliveryError
from hireloom.operators.records import parse_records, text_of
from hireloom.plans import audits
from hireloom.schema import HIRES
from hireloom.sources import large_files
from hireloom.sources.delivery import read_data_files
from hireloom.sources.files import list_files
from tests import brute_force, odd_rows
from tests.builders import make_hires_csv, write_files, write_packed
from tests.comparison import sort_rows, collect_sorted_rows

CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    "\n",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "a",
    "7",
    "NA",
    "\\",
    "é",
    "😀",
]
CSV_FRAGMENTS += [
    "\x00",
    "\ufeff",
    "\u2028",
    "\x85",
    '\n"',
    ',"',
    '"\n',
    '",',
    '"x\ny"',
]


def random_files(count, seed):
    rng = Random(seed)
    contents = [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 30))).encode()
        for _ in range(count)
    ]
    contents += [
        b"1,a\n2,b\n3,\xff\n",
        b"1,a\n2,\xed\xa0\x80\n",
        b"1,a\n\n\n2,\xc3",
        b'\xef\xbb\xbf"1\n,2",a\n3,b',
    ]
    return {f"{i}/hired_employees.csv": content for i, content in enumerate(contents)}


def assert_parsed_like_brute_force(delivery_df, files):
    parsed_df = parse_records(delivery_df).select(
        "object_key", "file_fault", "record_no", *map(text_of, HIRES.columns)
    )
    rows = parsed_df.collect()
    expected = {
        key: brute_force.parse_csv(content, 5) for key, content in files.items()
    }
    assert {row[:2] for row in rows} == {
        (key, result if isinstance(result, str) else None)
        for key, result in expected.items()
    }
    assert sort_rows(row for row in rows if row.record_no) == sort_rows(
        (key, None, record_no, *record)
        for key, records in expected.items()
        if isinstance(records, list)
        for record_no, record in enumerate(records, start=1)
    )


def test_parser_matches_reference_on_random_input(spark, tmp_path):
    files = random_files(4000, seed=1)
    assert_parsed_like_brute_force(
        read_data_files(spark, write_packed(tmp_path, files)), files
    )


@pytest.mark.parametrize("part_bytes", [1, 9])
def test_splitting_files_does_not_change_parsed_records(spark, tmp_path, part_bytes):
    files = random_files(600, seed=part_bytes)
    parts_df = read_data_files(
        spark, write_files(tmp_path, files), part_bytes=part_bytes
    )
    assert parts_df.count() > 2 * len(files)
    assert_parsed_like_brute_force(parts_df, files)


def test_unclosed_quote_does_not_prevent_splitting(spark, tmp_path):
    source = write_files(
        tmp_path, {"hired_employees.csv": '1,"Ana\n' + make_hires_csv(range(2, 500))}
    )
    parts = read_data_files(spark, source, part_bytes=1000).collect()
    assert {part.file_fault for part in parts} == {"unclosed_quote"}
    assert max(len(part.content) for part in parts) < 1100


def test_oversized_record_fails_only_its_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hireloom.sources.files.MAX_VALUE_BYTES", 100)
    source = write_files(
        tmp_path,
        {"a/jobs.csv": "1,A\n" * 9 + f"2,{'x' * 500}\n3,C\n", "b/jobs.csv": "4,D"},
    )
    records_df = parse_records(read_data_files(spark, source, part_bytes=10))
    assert set(collect_sorted_rows(records_df, "file_fault", "title_text")) == {
        ("record_too_long", None),
        (None, "D"),
    }


def test_splits_large_packed_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_files, "LARGE_VALUE_BYTES", 10)
    monkeypatch.setattr(large_files, "RECORDS_PER_PART", 2)
    files = random_files(2000, seed=2)
    parts_df = read_data_files(spark, write_packed(tmp_path, files))
    assert parts_df.count() > 1.2 * len(files)
    assert b"".join(
        row.content for row in parts_df.sort("object_key", "records_before").collect()
    ) == b"".join(files[key] for key in sorted(files))
    assert_parsed_like_brute_force(parts_df, files)


def test_very_long_files_and_fields_are_not_truncated(spark, tmp_path):
    text = (
        '1,"'
        + 'a ""b"",\n' * 200_000
        + '"'
        + "\n" * 100_000
        + make_hires_csv(range(2, 30_000))
    )
    records_df = parse_records(
        read_data_files(spark, write_packed(tmp_path, {"hired_employees.csv": text}))
    )
    expected = [
        (1, "1", 'a "b",\n' * 200_000),
        *((record_no, str(record_no), "Ana") for record_no in range(2, 30_000)),
    ]
    assert (
        collect_sorted_rows(records_df, "record_no", "id_text", "name_text") == expected
    )


@pytest.mark.parametrize("folders_per_task", [1000, 1])
def test_listing_includes_hidden_files_empty_files_and_special_character_paths(
    spark, tmp_path, folders_per_task
):
    files = {
        "_a/.b/_c.csv": "1",
        "100% r&d/a b/c:d/[e]*?.csv": "22",
        "a%20b/empty.csv": "",
        "top.txt": "333",
    }
    folder = write_files(tmp_path / "in 50%", files)
    for key in files:
        os.utime(f"{folder}/{key}", (86_400, 86_400))
    expected = [(key, datetime(1970, 1, 2), len(text)) for key, text in files.items()]
    assert collect_sorted_rows(
        list_files(spark, folder, folders_per_task)
    ) == sort_rows(expected)


def test_deletion_after_listing_fails_only_that_file(spark, tmp_path):
    files_df = read_data_files(
        spark, write_files(tmp_path, {"a/jobs.csv": "1,A", "b/jobs.csv": "2,B"})
    )
    (tmp_path / "a/jobs.csv").unlink()
    expected = [("a/jobs.csv", "cannot_open", None), ("b/jobs.csv", None, "B")]
    assert (
        collect_sorted_rows(
            parse_records(files_df), "object_key", "file_fault", "title_text"
        )
        == expected
    )


def test_persistent_read_error_fails_only_that_file(spark, tmp_path):
    files_df = read_data_files(
        spark, write_files(tmp_path, {"a/jobs.csv": "1,A", "b/jobs.csv": "2,B"})
    )
    (tmp_path / "a/jobs.csv").unlink()
    (tmp_path / "a/jobs.csv").mkdir()
    expected = [("a/jobs.csv", "cannot_open", None), ("b/jobs.csv", None, "B")]
    assert (
        collect_sorted_rows(
            parse_records(files_df), "object_key", "file_fault", "title_text"
        )
        == expected
    )


def test_unreachable_storage_fails_job(spark, tmp_path):
    (tmp_path / "mount").symlink_to(
        write_files(tmp_path / "store", {"a/jobs.csv": "1,A"})
    )
    files_df = read_data_files(spark, str(tmp_path / "mount"))
    (tmp_path / "mount").unlink()
    with pytest.raises(PythonException, match="FileNotFoundError"):
        files_df.collect()


def test_non_utf8_paths_are_reported_without_failing_job(spark, tmp_path):
    non_utf8_name = os.fsdecode("résumé".encode("latin-1"))
    source = write_files(
        tmp_path,
        {
            f"{non_utf8_name}.txt": "",
            f"{non_utf8_name}/a/jobs.csv": "1,A",
            "jobs.csv": "2,B",
        },
    )
    expected = [("jobs.csv", None), ("r\\xe9sum\\xe9/a/jobs.csv", "cannot_open")]
    assert (
        collect_sorted_rows(
            parse_records(read_data_files(spark, source)), "object_key", "file_fault"
        )
        == expected
    )
    assert list_files(spark, source, folders_per_task=0).count() == 3


def test_nul_byte_near_file_start_does_not_prevent_splitting(spark, tmp_path):
    files = {"hired_employees.csv": ("1,\0\n" + make_hires_csv(range(2, 100))).encode()}
    parts_df = read_data_files(spark, write_files(tmp_path, files), part_bytes=200)
    assert max(len(part.content) for part in parts_df.collect()) < 250
    assert_parsed_like_brute_force(parts_df, files)


def test_rejects_folder_with_both_packed_and_unpacked_data_files(spark, tmp_path):
    source = write_files(tmp_path, {"notes.csv": "no data file"})
    assert (
        read_data_files(spark, write_packed(tmp_path, {"jobs.csv": "1,A"})).count() == 1
    )
    write_files(tmp_path, {"a/b/jobs.csv": "2,B"})
    with pytest.raises(AmbiguousDeliveryError):
        read_data_files(spark, source)


@pytest.mark.parametrize(
    "job", [audits.bucket_manifest, audits.land_csv_records, audits.unreadable_files]
)
def test_packed_and_unpacked_files_give_same_results(spark, tmp_path, odd_tables, job):
    assert collect_sorted_rows(
        job(spark, write_files(tmp_path, odd_rows.FILES))
    ) == collect_sorted_rows(job(spark, odd_tables))
