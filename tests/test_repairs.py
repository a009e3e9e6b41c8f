"""Tests for record recovery and file repair, using synthetic, deliberately corrupted files."""

from random import Random

import pytest

from hireloom.plans.repairs import (
    REPAIR_LOG,
    recover_lost_hire_records,
    repair_failed_files,
)
from hireloom.sinks.warehouse import Warehouse
from tests import brute_force, odd_rows
from tests.builders import make_hires_csv, read_files, write_files, write_packed
from tests.comparison import collect_sorted_rows

VALID_CSV = '1,"Bo, Zoë €",2021-01-01,1,2\n2,Cy,,3,\n'
EXPECTED_ROWS = [(1, "Bo, Zoë €", "2021-01-01", 1, 2), (2, "Cy", None, 3, None)]

CORRUPTION_CASES = {
    "windows": (VALID_CSV.encode("cp1252"), "encoding"),
    "utf16": (VALID_CSV.encode("utf-16"), "encoding"),
    "utf16_unmarked": (VALID_CSV.encode("utf-16-be"), "encoding"),
    "semicolons": ("1;Bo, Zoë €;2021-01-01;1;2\r\n2;Cy;;3;\r\n", "delimiter"),
    "tabs": ('"1"\t"Bo, Zoë €"\t2021-01-01\t1\t2\n2\tCy\t\t3\n', "delimiter"),
    "header": (
        "Employee ID,name,datetime,department_id,job_id\n" + VALID_CSV,
        "header",
    ),
    "stray_comma": (VALID_CSV.replace('"', ""), "stray_comma"),
    "extra_fields": ('1,"Bo, Zoë €",2021-01-01,1,2,7\n2,Cy,,3,,,\n', "extra_fields"),
    "cut_off": (VALID_CSV + '3,"Di, Z', "cut_off"),
    "cut_in_a_character": ((VALID_CSV + '3,"Zoë').encode()[:-1], "cut_off"),
    "cut_outside_quotes": (
        "1;Bo, Zoë €;2021-01-01;1;2\n2;Cy;;3;\n3;Di;2021-0",
        "delimiter,cut_off",
    ),
    "cut_in_utf16": (
        (VALID_CSV + "3,Di,,1,12").encode("utf-16")[:-1],
        "encoding,cut_off",
    ),
    "open_quote": (VALID_CSV.replace("\n", '\n3,"Di\n', 1), "cut_off"),
    "all_at_once": (
        "id|name\n1|Bo, Zoë €|2021-01-01|1|2\n1|Twice\nx|Bad id\n2|Cy||3\n".encode(
            "cp1252"
        ),
        "encoding,delimiter,header",
    ),
}


@pytest.fixture(scope="module")
def repaired(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("repairs")
    files = {
        f"{name}/hired_employees.csv": content
        for name, (content, _) in CORRUPTION_CASES.items()
    }
    files |= {"sound/hired_employees.csv": VALID_CSV, "junk/jobs.csv": b"\x89PNG"}
    files |= {
        "mixed/jobs.csv": "\ufeff1,Zoë\n".encode()
        + "2,Zoé €\n".encode("cp1252")
        + "3,上\n".encode()
    }
    files |= {
        "torn/jobs.csv": "1,Zoë\n2,Zoé".encode()[:-1],
        "halves/jobs.csv": b"1\0,\0\0\xd8a\0\n\0",
    }
    files |= {"../jobs.csv": "1,Cook, Nights\n2,Porter,\n"}
    report_df = repair_failed_files(
        spark,
        write_packed(folder / "in", files),
        str(folder / "out"),
        str(folder / "log"),
    )
    return (
        {row.object_key: row for row in report_df.collect()},
        read_files(folder / "out"),
        str(folder / "log"),
    )


@pytest.mark.parametrize("name", CORRUPTION_CASES)
def test_repairs_each_corruption_type(repaired, name):
    report, files, _ = repaired
    key = f"{name}/hired_employees.csv"
    assert (report[key].repairs, report[key].records_rescued) == (
        CORRUPTION_CASES[name][1],
        2,
    )
    assert brute_force.load({key: files[key]})[0]["hired_employees"] == EXPECTED_ROWS


def test_skips_valid_files_and_only_reports_unrecoverable_files(repaired):
    report, files, _ = repaired
    assert "sound/hired_employees.csv" not in report | files
    assert report["junk/jobs.csv"].records_rescued == 0
    assert "junk/jobs.csv" not in files


def test_transcodes_only_non_utf8_lines(repaired):
    assert repaired[1]["mixed/jobs.csv"].decode() == "1,Zoë\n2,Zoé €\n3,上\n"


def test_incomplete_characters_are_not_decoded_as_valid(repaired):
    assert repaired[1]["torn/jobs.csv"].decode() == "1,Zoë\n"
    assert repaired[1]["halves/jobs.csv"].decode() == "1,\ufffda\n"


def test_escapes_path_traversal_in_object_keys(repaired):
    assert repaired[1]["%../jobs.csv"] == b'1,"Cook, Nights"\n2,Porter\n'


def test_repair_log_contains_dropped_records(spark, repaired):
    log_df = (
        Warehouse(spark, repaired[2])
        .read(REPAIR_LOG)
        .filter("object_key LIKE 'all_at_once/%'")
    )
    assert collect_sorted_rows(log_df, "record_no", "problem", "kept", "record") == [
        (1, "header", False, "id|name"),
        (3, "repeated_id", False, "1|Twice"),
        (4, "malformed", False, "x|Bad id"),
    ]


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_every_repaired_file_loads_in_full(spark, request, tmp_path, tables):
    report_df = repair_failed_files(
        spark, request.getfixturevalue(tables), str(tmp_path / "out")
    )
    loaded_counts = {
        key: brute_force.load({key: content})[1][key]
        for key, content in read_files(tmp_path / "out").items()
    }
    assert loaded_counts == dict(
        collect_sorted_rows(
            report_df.filter("records_rescued > 0"), "object_key", "records_rescued"
        )
    )


def test_large_file_is_fully_repaired_and_written_as_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hireloom.sinks.csv_files.RECORDS_PER_FILE", 10_000)
    source = write_packed(
        tmp_path / "in",
        {"a/hired_employees.csv": make_hires_csv(["id", *range(25_000)])},
    )
    repair_failed_files(spark, source, str(tmp_path / "out"), part_bytes=100_000)
    assert brute_force.load(read_files(tmp_path / "out"))[1] == {
        "a/hired_employees.csv": 9_999,
        "a/part-00001/hired_employees.csv": 10_000,
        "a/part-00002/hired_employees.csv": 5_001,
    }


def test_chunked_repair_matches_whole_file_repair(spark, tmp_path):
    # In UTF-16, each of these non-ASCII characters contains a CR or LF byte.
    text = "id;name\r\n" + "".join(
        f'{n};"č上\u0a15\n\n7,a\r\n""{n}""";2021-01-01;1;2\r\n' for n in range(40)
    )
    files = {
        f"{encoding}/hired_employees.csv": text.encode(encoding)
        for encoding in ("utf-8", "utf-16", "utf-16-be")
    }
    files["tabs/hired_employees.csv"] = text.replace(";", "\t")
    files["windows/hired_employees.csv"] = (
        make_hires_csv(range(3, 30)) + VALID_CSV.replace(", ", "\n")
    ).encode("cp1252")
    files["open/hired_employees.csv"] = '99,"Di\n' + make_hires_csv(range(30))
    rng = Random(1)
    for file_index in range(150):
        tokens = [
            b'"',
            b'""',
            b';"',
            b'"\n',
            b"\n",
            b"\r\n",
            b" ",
            b",",
            b";",
            b"a",
            "é".encode(),
            b"\xe9",
        ]
        lines = (
            b"\n%d;%s" % (n, b"".join(rng.choices(tokens, k=rng.randint(0, 5))))
            for n in range(8)
        )
        files[f"random/{file_index}/jobs.csv"] = b"".join(lines)

    def run_repair(name, source, **options):
        report_df = repair_failed_files(
            spark,
            source,
            str(tmp_path / name),
            str(tmp_path / f"{name}_log"),
            **options,
        )
        log_df = Warehouse(spark, str(tmp_path / f"{name}_log")).read(REPAIR_LOG)
        return (
            collect_sorted_rows(report_df),
            collect_sorted_rows(log_df),
            read_files(tmp_path / name),
        )

    packed_source = write_packed(tmp_path / "packed", files)
    whole_file_result = run_repair("whole", packed_source)
    assert sorted(
        row[-2] for row in whole_file_result[0] if row[1] == "hired_employees"
    ) == [29, 30, 40, 40, 40, 40]
    assert run_repair("packed_parts", packed_source, part_bytes=2) == whole_file_result
    assert (
        run_repair("plain_parts", write_files(tmp_path / "plain", files), part_bytes=13)
        == whole_file_result
    )


def test_recovered_hires_load_in_full_after_original_delivery(
    spark, odd_tables, tmp_path
):
    recovered_df = recover_lost_hire_records(spark, odd_tables, str(tmp_path / "again"))
    recovered_files = {
        f"zz/{key}": content for key, content in read_files(tmp_path / "again").items()
    }
    hires_before = brute_force.load(odd_rows.FILES)[0]["hired_employees"]
    hires_after = brute_force.load(odd_rows.FILES | recovered_files)[0][
        "hired_employees"
    ]
    assert (
        set(hires_after) - set(hires_before)
        == set(collect_sorted_rows(recovered_df.drop("object_key", "record_no")))
        != set()
    )
