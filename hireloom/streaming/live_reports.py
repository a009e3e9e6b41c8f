"""Reports that are updated incrementally from streaming hires and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, explode, weekday

from hireloom.operators.feed import (
    get_latest_messages,
    filter_unapplied_messages,
    signed_changes,
)
from hireloom.operators.hires import (
    filter_above_mean,
    count_by_quarter,
    count_hires,
    filter_dated_hires,
    filter_by_hire_year,
    filter_known_references,
    join_department,
    join_labels,
)
from hireloom.operators.keys import prune_by_id_ranges
from hireloom.operators.shaping import union_by_name
from hireloom.schema import FEED_TABLE, HIRES, REPORT_YEAR
from hireloom.scratch import stage
from hireloom.sinks.warehouse import (
    Change,
    Replace,
    Upsert,
    Warehouse,
    open_target_warehouse,
)
from hireloom.sources.tables import StoredTables
from hireloom.streaming.runner import upsert_stream, run_stream, write_sorted_copy
from hireloom.streaming.sources import read_stream

QUARTER_REPORT = "live_quarter_report"
TRAILING_HIRES = "trailing_hires"


def stream_hires_by_quarter(
    spark: SparkSession,
    tables: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain quarterly counts of streamed hires for all years in ``live_quarter_report``.

    The state holds one row per year, department and job, and each micro-batch writes only the rows it changed.
    """
    stored = StoredTables(spark, tables)
    hires = join_labels(
        filter_dated_hires(read_stream(spark, tables, HIRES.name)),
        stored.departments,
        stored.jobs,
    )
    key_columns = ["hire_year", "department", "job"]
    return upsert_stream(
        count_by_quarter(hires, *key_columns),
        key_columns,
        open_target_warehouse(spark, target),
        QUARTER_REPORT,
        interval,
    )


def stream_trailing_hires(
    spark: SparkSession,
    tables: str,
    target: str | None = None,
    interval: str | None = None,
    weeks: int = 4,
) -> DataFrame:
    """Maintain sliding-window hire counts per department in ``trailing_hires``. A window starts every Monday."""
    departments = StoredTables(spark, tables).departments
    hires = filter_known_references(
        filter_dated_hires(read_stream(spark, tables, HIRES.name)),
        department_id=departments,
    )
    week_start = date_sub("hire_day", weekday("hire_day"))
    window_starts = explode(
        array(*(date_sub(week_start, 7 * week) for week in range(weeks)))
    )
    key_columns = ["department_id", "period_start"]
    counts = count_hires(
        hires.select("department_id", window_starts.alias("period_start")), *key_columns
    )
    return upsert_stream(
        counts,
        key_columns,
        open_target_warehouse(spark, target),
        TRAILING_HIRES,
        interval,
    )


def stream_departments_above_mean(
    spark: SparkSession,
    tables: str,
    target: str | None = None,
    interval: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Maintain the departments with above-average hire counts in ``above_mean_<year>`` from the feed.

    The stored hires are counted once. Each micro-batch then applies its corrections to the counts as signed deltas,
    looking up the previous rows in a column-pruned, sorted copy of that year's hires.
    """
    stored = StoredTables(spark, tables)
    warehouse = open_target_warehouse(spark, target)
    report_table, counts_table, messages_table, hires_table = (
        f"above_mean_{year}{suffix}"
        for suffix in ("", "_counts", "_messages", "_hires")
    )
    base_hires = write_sorted_copy(
        warehouse,
        hires_table,
        filter_by_hire_year(stored.hires, year).select(
            "id", "datetime", "department_id"
        ),
    )

    def build_report_changes(totals: DataFrame) -> dict[str, Change]:
        totals = stage(totals.filter(col("total_hired") > 0), "totals")
        above_mean = filter_above_mean(
            join_department(totals, stored.departments, "department_name"),
            "total_hired",
        )
        report = above_mean.select("department_id", "department_name", "total_hired")
        return {counts_table: Replace(totals), report_table: Replace(report)}

    def process_batch(messages: DataFrame, snapshot: Warehouse) -> dict[str, Change]:
        latest = get_latest_messages(messages)
        applied = snapshot.read_or_empty(messages_table, latest.schema)
        corrections = stage(filter_unapplied_messages(latest, applied), "corrections")
        deltas = filter_by_hire_year(
            signed_changes(
                corrections, prune_by_id_ranges(base_hires, corrections), applied
            ),
            year,
        )
        counts_and_deltas = union_by_name(
            [
                snapshot.read(counts_table),
                deltas.select("department_id", col("weight").alias("total_hired")),
            ]
        )
        totals = counts_and_deltas.groupBy("department_id").agg(
            F.sum("total_hired").alias("total_hired")
        )
        return {
            **build_report_changes(totals),
            messages_table: Upsert(corrections, ["id"]),
        }

    if counts_table not in warehouse.names:
        warehouse.commit(
            build_report_changes(
                count_hires(base_hires, "department_id", name="total_hired")
            )
        )
    return run_stream(
        read_stream(spark, tables, FEED_TABLE),
        warehouse,
        report_table,
        process_batch,
        interval,
    ).read(report_table)
