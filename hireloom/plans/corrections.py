"""Batch jobs that apply the hire feed to the stored hires, their version history and a published report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    map_from_arrays,
    struct,
    when,
)

from hireloom.functions.dates import timestamp_ntz_literal
from hireloom.operators.feed import (
    MESSAGE_ORDER,
    get_latest_messages,
    filter_unapplied_messages,
    signed_changes,
)
from hireloom.operators.hires import (
    QUARTER_COLUMNS,
    QUARTERS,
    count_by_quarter,
    filter_by_hire_year,
    quarter_sums,
    join_labels,
    add_parsed_time,
)
from hireloom.operators.history import (
    build_short_version_history,
    build_version_history,
)
from hireloom.operators.shaping import union_by_name
from hireloom.operators.skew import filter_by_matching_keys, summarise_groups
from hireloom.plans.imports import APPLIED_MESSAGES
from hireloom.plans.reports import count_quarterly_hires
from hireloom.schema import HIRES, REPORT_YEAR
from hireloom.scratch import stage, stage_with_count
from hireloom.sinks.warehouse import Replace, Upsert, open_target_warehouse
from hireloom.sources.tables import StoredTables

MESSAGES_WITHOUT_ID = "messages_without_id"
HIRE_VERSIONS = "hire_versions"


def merge_hire_feed(
    spark: SparkSession, tables: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed into the hires table of ``target`` and return that table with each row's outcome for this run.

    A missing target table is initialized from the stored hires. The latest message per id replaces the whole row or is
    inserted; only changed rows are written. Messages without an id go to ``messages_without_id``.
    The ``applied_messages`` table tracks the latest message per id, so later runs ignore stale messages.
    """
    stored = StoredTables(spark, tables)
    warehouse = open_target_warehouse(spark, target)
    if HIRES.name not in warehouse.names:
        warehouse.replace({HIRES.name: stored.hires})

    row_values = struct(*HIRES.value_columns)
    previous_values = col("before")
    latest = get_latest_messages(stored.feed)
    tracking_columns = ["id", *MESSAGE_ORDER]
    unapplied = filter_unapplied_messages(
        latest,
        warehouse.read_or_empty(
            APPLIED_MESSAGES, latest.select(*tracking_columns).schema
        ),
    )
    current_hires = filter_by_matching_keys(
        warehouse.read(HIRES.name), stored.feed, "id"
    ).select("id", row_values.alias("before"))
    outcome = (
        when(previous_values.isNull(), "inserted")
        .when(previous_values != row_values, "updated")
        .alias("outcome")
    )
    compared = stage(
        unapplied.join(current_hires, "id", "left").select(*latest.columns, outcome),
        "changes",
    )
    changes = compared.filter(col("outcome").isNotNull())

    null_id_messages = stored.feed.filter(col("id").isNull()).distinct()
    warehouse.commit(
        {
            HIRES.name: Upsert(changes.select(*HIRES.columns), ["id"]),
            APPLIED_MESSAGES: Upsert(compared.select(*tracking_columns), ["id"]),
            MESSAGES_WITHOUT_ID: Upsert(null_id_messages, ["message_id"]),
        }
    )
    merged = warehouse.read(HIRES.name).join(
        changes.select("id", "outcome"), "id", "left"
    )
    return merged.fillna({"outcome": "unchanged"})


def hire_versions(
    spark: SparkSession, tables: str, target: str | None = None
) -> DataFrame:
    """Write every version of each hire, with its validity period, to the SCD Type 2 table ``hire_versions``.

    An id's stored row comes first and has no ``valid_from``; its messages follow in order. No-op messages do not
    create a version. Most hires have no messages and bypass the sort.
    """
    stored = StoredTables(spark, tables)
    messages = stored.feed.filter(col("id").isNotNull()).select(
        *HIRES.columns, *MESSAGE_ORDER
    )
    message_groups = summarise_groups(messages, ["id"])
    records = union_by_name(
        [messages, stored.hires.join(message_groups.summaries, "id", "left_semi")]
    )
    histories = [
        stored.hires.join(message_groups.summaries, "id", "left_anti").withColumn(
            "version_no", lit(1)
        )
    ]
    if message_groups.has_hot_keys:
        hot_keys = message_groups.hot_keys()
        hot_key_records = records.join(hot_keys, "id", "left_semi").distinct()
        histories.append(
            build_version_history(
                hot_key_records, "id", MESSAGE_ORDER, HIRES.value_columns
            )
        )
        records = records.join(hot_keys, "id", "left_anti")

    warehouse = open_target_warehouse(spark, target)
    short_histories = build_short_version_history(
        records, "id", MESSAGE_ORDER, HIRES.value_columns
    )
    warehouse.replace({HIRE_VERSIONS: union_by_name([short_histories, *histories])})
    return warehouse.read(HIRE_VERSIONS)


def restate_quarter_report(
    spark: SparkSession, tables: str, target: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Incrementally update a quarterly report from the feed and return the counts that changed since publication.

    The first run saves the report of the stored hires as ``published_report_<year>``. Each run then updates
    ``quarter_report_<year>`` with the deltas from unapplied messages, avoiding a full recompute.
    """
    stored = StoredTables(spark, tables)
    warehouse = open_target_warehouse(spark, target)
    published_table = f"published_report_{year}"
    current_table = f"quarter_report_{year}"
    applied_table = f"{APPLIED_MESSAGES}_{year}"
    if published_table not in warehouse.names:
        warehouse.replace(
            {
                published_table: count_quarterly_hires(
                    stored.hires, stored.departments, stored.jobs, year
                )
            }
        )

    latest = get_latest_messages(stored.feed)
    applied = warehouse.read_or_empty(applied_table, latest.schema)
    corrections, correction_count = stage_with_count(
        filter_unapplied_messages(latest, applied), "corrections"
    )
    if correction_count or current_table not in warehouse.names:
        changes = filter_by_hire_year(
            signed_changes(corrections, stored.hires, applied), year
        )
        deltas = count_by_quarter(
            changes, "department_id", "job_id", weight=col("weight")
        )
        labelled_deltas = join_labels(deltas, stored.departments, stored.jobs)
        report = warehouse.read(
            current_table if current_table in warehouse.names else published_table
        )
        restated = (
            union_by_name([report, labelled_deltas])
            .groupBy("department", "job")
            .agg(*quarter_sums())
        )
        rows_with_hires = restated.filter(greatest(*QUARTER_COLUMNS) > 0)
        warehouse.commit(
            {
                current_table: Replace(rows_with_hires),
                applied_table: Upsert(corrections, ["id"]),
            }
        )
    return diff_quarter_reports(
        warehouse.read(published_table), warehouse.read(current_table)
    )


def diff_quarter_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the counts that differ between two quarterly reports, treating missing rows as zeros."""

    def unpivot_quarters(report: DataFrame, value_column: str) -> DataFrame:
        counts_by_quarter = map_from_arrays(
            lit(list(QUARTERS)), array(*QUARTER_COLUMNS)
        )
        return report.select(
            "department",
            "job",
            explode(counts_by_quarter).alias("hire_quarter", value_column),
        )

    count_columns = ["hires_before", "hires_after"]
    combined = union_by_name(
        map(unpivot_quarters, (before, after), count_columns)
    ).fillna(0, count_columns)
    totals = combined.groupBy("department", "job", "hire_quarter").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return totals.filter(col("hires_before") != col("hires_after"))


def quarter_report_as_of(
    spark: SparkSession,
    tables: str,
    moment: datetime | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Return the point-in-time quarterly report as of ``moment``, which defaults to the end of ``year``.

    Only messages received before that cutoff are applied to the stored hires, so past figures are reproducible.
    """
    stored = StoredTables(spark, tables)
    messages = stored.feed.filter(
        col("received_at") < timestamp_ntz_literal(moment or datetime(year + 1, 1, 1))
    )
    uncorrected = stored.hires.join(messages.select("id").distinct(), "id", "left_anti")
    return count_quarterly_hires(
        union_by_name([uncorrected, get_latest_messages(messages)]),
        stored.departments,
        stored.jobs,
        year,
    )


def normalize_feed_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each message's date string, including manually entered formats, and return its timestamp and format.

    The formats are ``iso``, ``month_first`` (7/4/2021), ``compact`` (20210704), ``month_name`` (Jul 4, 2021),
    ``end_of_day`` (hour 24:00:00) and ``epoch``. Anything else is ``unreadable``, and null is ``missing``.
    """
    messages = add_parsed_time(StoredTables(spark, tables).feed)
    date_format = (
        when(col("datetime").isNull(), "missing")
        .when(col("parsed_time").isNull(), "unreadable")
        .otherwise(col("date_form"))
    )
    return messages.select(
        "message_id", date_format.alias("date_form"), "parsed_time"
    ).distinct()
