"""Tests for streaming jobs with incremental, out-of-order input and restarts between batches."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from hireloom.errors import TableNotFoundError
from hireloom.operators import keys
from hireloom.sinks.warehouse import Warehouse
from hireloom.streaming import (
    ingestion,
    ingestion_sql,
    live_reports,
    live_reports_sql,
    monitors,
    monitors_sql,
    uploads,
    uploads_sql,
)
from tests import odd_rows
from tests.builders import (
    UPLOADED_AT,
    make_hires_csv,
    write_files,
    write_packed,
    write_tables,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.failures import stopping_after_commit, stopping_before_commit

STREAMS = {
    uploads.stream_import_hire_files: ("bucket_objects", uploads_sql.IMPORTED_HIRES),
    ingestion.stream_enforce_hire_key: ("hire_feed", ingestion_sql.MESSAGE_VERDICTS),
    ingestion.stream_upsert_hires: ("hire_feed", ingestion_sql.CURRENT_HIRES),
    live_reports.stream_hires_by_quarter: (
        "hired_employees",
        live_reports_sql.QUARTER_REPORT_ALL_YEARS,
    ),
    live_reports.stream_trailing_hires: (
        "hired_employees",
        live_reports_sql.TRAILING_HIRES,
    ),
    live_reports.stream_departments_above_mean: (
        "hire_feed",
        live_reports_sql.CORRECTED_DEPARTMENTS_ABOVE_MEAN,
    ),
    monitors.stream_feed_quality: ("hire_feed", monitors_sql.FEED_QUALITY),
    monitors.stream_closed_quarter_alerts: (
        "hire_feed",
        monitors_sql.CLOSED_QUARTER_ALERTS,
    ),
}


@pytest.mark.parametrize("stream", STREAMS)
def test_result_is_independent_of_restarts_and_arrival_order(spark, tmp_path, stream):
    source_table, reference_sql = STREAMS[stream]
    static_tables = odd_rows.tables()
    rows = static_tables.pop(source_table)
    Random(1).shuffle(rows)
    tables = write_tables(tmp_path / "in", **static_tables)
    target = str(tmp_path / "out")

    write_tables(tmp_path / "in", **{source_table: rows[0::3]})
    stream(spark, tables, target)
    write_tables(tmp_path / "in", **{source_table: rows[1::3]})
    for inject_failure in (stopping_before_commit, stopping_after_commit):
        with inject_failure(), pytest.raises(StreamingQueryException, match="Stopped"):
            stream(spark, tables, target)
    write_tables(tmp_path / "in", **{source_table: rows[2::3]})

    assert_matches_sql(stream(spark, tables, target), tables, reference_sql)
    version = Warehouse(spark, target).version
    stream(spark, tables, target)
    assert Warehouse(spark, target).version == version


def test_ingests_new_files_from_plain_folder(spark, tmp_path):
    # The second file is synthetic and deliberately contains a non-numeric id.
    initial_files = {
        "r&d 100%/hired_employees.csv": make_hires_csv([1, 2]),
        "bad/hired_employees.csv": make_hires_csv([5, "x"]),
    }
    source = write_files(tmp_path / "in box", initial_files)
    target = str(tmp_path / "out")
    uploads.stream_import_hire_files(spark, source, target)
    write_files(
        tmp_path / "in box",
        {"a/hired_employees.csv": make_hires_csv([2, 3]), "a/jobs.csv": "4,Cook\n"},
    )

    hires = collect_sorted_rows(
        uploads.stream_import_hire_files(spark, source, target), "id", "object_key"
    )
    assert [(hire_id, key.split("/")[0]) for hire_id, key in hires] == [
        (1, "r&d 100%"),
        (2, "r&d 100%"),
        (3, "a"),
    ]
    failed_df = Warehouse(spark, target).read(uploads.FAILED_FILES)
    assert collect_sorted_rows(failed_df, "object_key", "error") == [
        ("bad/hired_employees.csv", "record 2: malformed")
    ]


@pytest.mark.usefixtures("as_on_large_data")
@pytest.mark.parametrize(("broadcast_rows", "passes"), [(1000, 3), (0, 7)])
def test_edge_case_uploads_load_with_expected_scan_count(
    spark, tmp_path, monkeypatch, staged_scans, broadcast_rows, passes
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", broadcast_rows)
    # The files are synthetic, and some are deliberately corrupted.
    contents = {
        "b": make_hires_csv([*range(1, 1200), 1]),
        "c": make_hires_csv([7, 1100, 5000]) + "5001,,,,",
        "d": make_hires_csv([6000, "", "x"]),
        "e": make_hires_csv([7000] * 3),
        "empty": "",
        "latin": b"8000,Zo\xeb",
    }
    source = write_packed(
        tmp_path / "in",
        {f"{name}/hired_employees.csv": text for name, text in contents.items()},
    )
    target = str(tmp_path / "out")
    assert_matches_sql(
        uploads.stream_import_hire_files(spark, source, target),
        source,
        uploads_sql.IMPORTED_HIRES,
    )
    assert collect_sorted_rows(
        Warehouse(spark, target).read(uploads.FAILED_FILES),
        "rows_read",
        "rows_loaded",
        "error",
    ) == [
        (0, 0, "invalid_utf8"),
        (3, 0, "record 2: null_id"),
        (3, 0, "record 2: repeated hired_employees id 7000"),
        (1200, 1000, "record 1200: repeated hired_employees id 1"),
    ]
    assert staged_scans.count("records") == passes

    new_files = {
        "a/hired_employees.csv": make_hires_csv([8, *range(9000, 9020)]),
        "z/hired_employees.csv": make_hires_csv([9]),
    }
    write_packed(tmp_path / "in", new_files)
    assert_matches_sql(
        uploads.stream_import_hire_files(spark, source, target),
        source,
        uploads_sql.IMPORTED_HIRES,
    )


def test_loads_from_arrival_notifications_without_listing_source(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        uploads, "list_objects", lambda *_: pytest.fail("the folder was listed")
    )
    files = {
        "a/hired_employees.csv": make_hires_csv([1, 2]),
        "unannounced/hired_employees.csv": make_hires_csv([3]),
    }
    notifications = [
        ("a/hired_employees.csv", UPLOADED_AT, len(files["a/hired_employees.csv"]))
    ] * 2
    schema = "object_key string, last_modified timestamp_ntz, size_bytes bigint"
    spark.createDataFrame(notifications, schema).write.parquet(str(tmp_path / "lists"))
    hires_df = uploads.stream_import_hire_files(
        spark, write_files(tmp_path / "in", files), arrivals=f"{tmp_path}/lists"
    )
    assert collect_sorted_rows(hires_df, "id") == [(1,), (2,)]


def test_plain_folder_with_hidden_files_matches_packed_source(spark, tmp_path):
    objects = [
        (f"_in/.{key}", uploaded_at, content)
        for key, uploaded_at, content in odd_rows.make_bucket_objects()
    ]
    source = str(tmp_path / "in")
    target = str(tmp_path / "out")

    def upload_objects(rows):
        for key, uploaded_at, content in rows:
            write_files(tmp_path / "in", {key: content})
            os.utime(tmp_path / "in" / key, (uploaded_at.timestamp(),) * 2)

    upload_objects(objects[0::2])
    with stopping_after_commit(), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        uploads.stream_import_hire_files(spark, source, target)
    upload_objects(objects[1::2])

    packed_source = write_tables(tmp_path / "packed", bucket_objects=objects)
    assert_matches_sql(
        uploads.stream_import_hire_files(spark, source, target),
        packed_source,
        uploads_sql.IMPORTED_HIRES,
    )
    uploads.stream_import_hire_files(spark, source, target)
    assert Warehouse(spark, target).version == 2


def test_stream_with_trigger_interval_processes_input_until_stopped(spark, tmp_path):
    tables = write_tables(
        tmp_path / "in",
        departments=odd_rows.DEPARTMENTS,
        hired_employees=odd_rows.hires()[:600],
    )
    target = str(tmp_path / "out")

    def wait_for_commit(version):
        deadline = time.monotonic() + 120
        while Warehouse(spark, target).version < version:
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            live_reports.stream_trailing_hires,
            spark,
            tables,
            target,
            "200 milliseconds",
        )
        try:
            wait_for_commit(version=1)
            write_tables(tmp_path / "in", hired_employees=odd_rows.hires()[600:])
            wait_for_commit(version=2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_matches_sql(stream_future.result(), tables, live_reports_sql.TRAILING_HIRES)


def test_missing_source_raises_table_not_found(spark, tmp_path):
    with pytest.raises(TableNotFoundError):
        monitors.stream_closed_quarter_alerts(spark, str(tmp_path))


def test_per_message_state_uses_rocksdb_and_session_is_restored(
    spark, odd_tables, tmp_path
):
    original_conf = spark.conf.getAll
    monitors.stream_closed_quarter_alerts(spark, odd_tables, str(tmp_path))
    assert (
        "RocksDB" in (tmp_path / "_streams" / monitors.ALERTS / "offsets/0").read_text()
    )
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
