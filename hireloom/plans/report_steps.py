"""Intermediate results of the two standard reports, for tracing a metric back to its source records.

Each job returns the output of one step of :mod:`hireloom.plans.reports`, using the same operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, quarter

from hireloom.operators.hires import (
    filter_above_mean,
    count_by_quarter,
    count_hires,
    filter_dated_hires,
    filter_by_hire_year,
    mean_subquery,
    quarter_indicators,
    join_department,
    add_hire_time,
    join_labels,
)
from hireloom.plans.reports import (
    count_hires_by_department,
    sort_by_labels,
    rank_by_total_hires,
)
from hireloom.schema import HIRES, REPORT_YEAR
from hireloom.sources.tables import StoredTables


def rename_hire_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Select each hire's id, name and date, renamed to avoid collisions with lookup table columns."""
    return (
        StoredTables(spark, tables)
        .hires.select("id", "name", "datetime")
        .toDF("hire_id", "employee", "hired_at")
    )


def parse_hire_times(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each hire's date string into the wall-clock timestamp used by the reports."""
    return add_hire_time(StoredTables(spark, tables).hires).select(
        "id", "datetime", "hire_time"
    )


def hire_years(spark: SparkSession, tables: str) -> DataFrame:
    """Return the calendar year of each hire, or null if it has no hire time."""
    return parse_hire_times(spark, tables).select(
        "id", F.year("hire_time").alias("hire_year")
    )


def hire_quarters(spark: SparkSession, tables: str) -> DataFrame:
    """Return the calendar quarter of each hire, or null if it has no hire time."""
    return parse_hire_times(spark, tables).select(
        "id", quarter("hire_time").alias("hire_quarter")
    )


def hire_quarter_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Return four indicator columns per hire: 1 for its quarter and 0 for the others."""
    return hire_quarters(spark, tables).select("id", *quarter_indicators())


def hires_of_year(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the stored hire records for the given calendar year."""
    return filter_by_hire_year(StoredTables(spark, tables).hires, year).select(
        *HIRES.columns
    )


def hires_with_department(spark: SparkSession, tables: str) -> DataFrame:
    """Return hires that have a known department, with the department name."""
    stored = StoredTables(spark, tables)
    return join_department(stored.hires, stored.departments).select(
        "id", "department_id", "department"
    )


def hires_with_department_and_job(spark: SparkSession, tables: str) -> DataFrame:
    """Return hires that have both a known department and a known job, with the department name and job title."""
    stored = StoredTables(spark, tables)
    return join_labels(stored.hires, stored.departments, stored.jobs).select(
        "id", "department", "job"
    )


def count_quarterly_hires_by_id(spark: SparkSession, tables: str) -> DataFrame:
    """Count dated hires per year, department id and job id by quarter, before joining to the lookup tables."""
    return count_by_quarter(
        filter_dated_hires(StoredTables(spark, tables).hires),
        "hire_year",
        "department_id",
        "job_id",
    )


def list_department_job_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """List every department and job pair with at least one hire, in the quarterly report's sort order."""
    stored = StoredTables(spark, tables)
    pair_counts = join_labels(
        count_hires(stored.hires, "department_id", "job_id"),
        stored.departments,
        stored.jobs,
    )
    return sort_by_labels(
        pair_counts.groupBy("department", "job").agg(F.sum("hires").alias("hires"))
    )


def hires_per_department(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count hires in ``year`` per known department, omitting departments with no hires."""
    stored = StoredTables(spark, tables)
    return count_hires_by_department(stored.hires, stored.departments, year)


def mean_hires_per_department(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the mean hire count across departments that hired in ``year``, or null if there are none."""
    return hires_per_department(spark, tables, year).agg(
        avg("total_hired").alias("mean_hired")
    )


def departments_beside_mean(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each department's hire count for ``year``, with the mean across departments."""
    totals = hires_per_department(spark, tables, year)
    return totals.withColumn("mean_hired", mean_subquery(totals, "total_hired"))


def totals_above_mean(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the departments whose hire count for ``year`` is strictly above the mean, unsorted."""
    return filter_above_mean(hires_per_department(spark, tables, year), "total_hired")


def rank_departments_by_hires(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank departments by their hire count for ``year``, in descending order."""
    return rank_by_total_hires(hires_per_department(spark, tables, year))
