"""Tests for incremental runs and idempotency of the batch jobs that apply the hire feed."""

from datetime import datetime

import pytest

from hireloom.plans import common_sql, corrections, corrections_sql
from hireloom.sinks.warehouse import Warehouse
from tests import odd_rows
from tests.builders import write_tables
from tests.comparison import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.failures import Stopped, stopping_before_commit

FEED = odd_rows.feed()


def apply_in_two_parts(job, spark, base_dir):
    """Run the job on half the feed, fail a full-feed run before it commits, then rerun the full feed twice."""
    tables = write_tables(
        base_dir / "in", **odd_rows.tables() | {"hire_feed": FEED[:300]}
    )
    target = str(base_dir / "out")
    job(spark, tables, target)
    write_tables(base_dir / "in", hire_feed=FEED[300:])
    with stopping_before_commit(), pytest.raises(Stopped):
        job(spark, tables, target)
    job(spark, tables, target)
    return job(spark, tables, target), tables, Warehouse(spark, target)


def test_merge_is_idempotent(spark, tmp_path):
    merged_df, tables, warehouse = apply_in_two_parts(
        corrections.merge_hire_feed, spark, tmp_path
    )
    expected_sql = f"SELECT * REPLACE ('unchanged' AS outcome) FROM ({corrections_sql.MERGE_OUTCOMES})"
    assert_matches_sql(merged_df, tables, expected_sql)
    null_id_messages = {message for message in FEED if message[3] is None}
    assert collect_sorted_rows(
        warehouse.read(corrections.MESSAGES_WITHOUT_ID)
    ) == sort_rows(null_id_messages)


def test_restated_report_matches_full_recompute(spark, tmp_path):
    diff_df, tables, warehouse = apply_in_two_parts(
        corrections.restate_quarter_report, spark, tmp_path
    )
    assert_matches_sql(diff_df, tables, corrections_sql.QUARTER_REPORT_DIFF)
    recompute_sql = common_sql.quarter_report_sql(common_sql.MERGED_HIRES)
    assert_matches_sql(warehouse.read("quarter_report_2021"), tables, recompute_sql)


def test_merge_ignores_stale_message_in_later_run(spark, tmp_path):
    def run_merge(month, name):
        feed = [
            (month, datetime(2021, month, 1), None, hire_id, name, None, None, None)
            for hire_id in (1, 2)
        ]
        hires = [(1, "Stored", None, None, None), (2, "Newer", None, None, None)]
        tables = write_tables(tmp_path / name, hired_employees=hires, hire_feed=feed)
        return collect_sorted_rows(
            corrections.merge_hire_feed(spark, tables, str(tmp_path / "out")),
            "id",
            "name",
            "outcome",
        )

    assert run_merge(11, "Newer") == [
        (1, "Newer", "updated"),
        (2, "Newer", "unchanged"),
    ]
    assert run_merge(10, "Older") == [
        (1, "Newer", "unchanged"),
        (2, "Newer", "unchanged"),
    ]
