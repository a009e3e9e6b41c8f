"""The two standard reports: hires by quarter, and departments that hired above the mean."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from hireloom.functions.text import dictionary_sort_keys
from hireloom.operators.hires import (
    filter_above_mean,
    apply_date_options,
    count_by_quarter,
    count_hires,
    filter_by_hire_year,
    quarter_sums,
    join_department,
    join_labels,
)
from hireloom.operators.ordering import with_position
from hireloom.schema import REPORT_YEAR
from hireloom.scratch import output_path
from hireloom.sinks.json_records import write_json_records
from hireloom.sources.tables import StoredTables

ROW_POSITION = "row_position"


def count_quarterly_hires(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Count hires in ``year`` per department name and job title, with one column per quarter, unsorted.

    Only hires with a known department and job are counted. Rows are grouped by label rather than id, so lookup rows
    with equal or null labels are merged.
    """
    counts_by_id = count_by_quarter(
        filter_by_hire_year(hires, year), "department_id", "job_id"
    )
    return (
        join_labels(counts_by_id, departments, jobs)
        .groupBy("department", "job")
        .agg(*quarter_sums())
    )


def sort_by_labels(df: DataFrame) -> DataFrame:
    """Sort and number rows by ``department`` and ``job`` in dictionary order, nulls last."""
    return with_position(df, dictionary_sort_keys("department", "job"), ROW_POSITION)


def count_hires_by_department(
    hires: DataFrame, departments: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Count hires in ``year`` per known department, regardless of job.

    Departments with no hires are omitted, and departments that share a name are counted separately.
    """
    counts = count_hires(
        filter_by_hire_year(hires, year), "department_id", name="total_hired"
    )
    with_names = join_department(counts, departments, "department_name")
    return with_names.select("department_id", "department_name", "total_hired")


def rank_by_total_hires(totals: DataFrame) -> DataFrame:
    """Sort and number department totals in descending order, breaking ties by smallest id."""
    return with_position(totals, [desc("total_hired"), "department_id"], ROW_POSITION)


def build_above_mean_report(
    hires: DataFrame, departments: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank departments strictly above the year's mean, largest first. The mean excludes departments with no hires."""
    return rank_by_total_hires(
        filter_above_mean(
            count_hires_by_department(hires, departments, year), "total_hired"
        )
    )


def publish_report(report: DataFrame, output_dir: str) -> DataFrame:
    """Write a numbered report as JSON records, preserving row order, and return it."""
    write_json_records(report.drop(ROW_POSITION), output_dir)
    return report


def hires_by_quarter(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
    strict: bool = False,
    hand_typed: bool = False,
) -> DataFrame:
    """Count hires in ``year`` per department and job by quarter, and write the report as JSON records.

    Hires with unparseable dates are excluded, or fail the job if ``strict`` is set. With ``hand_typed``, formats such
    as 7/4/2021, 20210704 and Jul 4, 2021 are also accepted.
    """
    output_dir = output_path(spark, output, "hires_by_quarter")
    stored = StoredTables(spark, tables)
    hires = apply_date_options(stored.hires, strict, hand_typed)
    return publish_report(
        sort_by_labels(
            count_quarterly_hires(hires, stored.departments, stored.jobs, year)
        ),
        output_dir,
    )


def departments_above_mean(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
    strict: bool = False,
    hand_typed: bool = False,
) -> DataFrame:
    """List the departments whose hire count for ``year`` is above the mean, and write them as JSON records.

    Hires with unparseable dates are excluded, or fail the job if ``strict`` is set. With ``hand_typed``, formats such
    as 7/4/2021, 20210704 and Jul 4, 2021 are also accepted.
    """
    output_dir = output_path(spark, output, "departments_above_mean")
    stored = StoredTables(spark, tables)
    hires = apply_date_options(stored.hires, strict, hand_typed)
    return publish_report(
        build_above_mean_report(hires, stored.departments, year), output_dir
    )
