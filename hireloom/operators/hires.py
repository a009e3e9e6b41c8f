"""Shared transformations for hiring reports: date parsing, hire counts and lookup joins.

Reports aggregate by id before joining. The joins then see one row per group instead of one per hire, so large
departments cause no skew. No join uses a broadcast hint; Spark picks the strategy based on file size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, trim, when

from hireloom.errors import UnreadableDateError
from hireloom.functions.dates import (
    detect_date_format,
    extract_timestamp_fields,
    timestamp_from_fields,
    hire_time,
    contains_year,
    parse_timestamp_by_format,
)
from hireloom.operators.shaping import add_columns_without_pushdown

QUARTERS = (1, 2, 3, 4)
QUARTER_COLUMNS = tuple(f"q{quarter}" for quarter in QUARTERS)
DROP_REASONS = (
    "no_date",
    "unreadable_date",
    "no_department",
    "unknown_department",
    "no_job",
    "unknown_job",
)


def add_hire_time(hires: DataFrame) -> DataFrame:
    """Add ``hire_time``, which is null if ``datetime`` is missing or unparseable."""
    return add_columns_without_pushdown(
        hires, {"hire_time": hire_time(col("datetime"))}
    )


def add_parsed_time(hires: DataFrame) -> DataFrame:
    """Add the detected ``date_form`` and the ``parsed_time`` of ``datetime``, including manually entered formats."""
    text = trim("datetime")
    with_format = add_columns_without_pushdown(
        hires, {"_text": text, "date_form": detect_date_format(text)}
    )
    return add_columns_without_pushdown(
        with_format,
        {"parsed_time": parse_timestamp_by_format(col("_text"), col("date_form"))},
    ).drop("_text")


def add_lenient_hire_time(hires: DataFrame) -> DataFrame:
    """Add ``hire_time`` by parsing ``datetime`` in any common format, or null if none matches."""
    with_fields = add_columns_without_pushdown(
        hires, {"_fields": extract_timestamp_fields(col("datetime"))}
    )
    return add_columns_without_pushdown(
        with_fields, {"hire_time": timestamp_from_fields(col("_fields"))}
    ).drop("_fields")


def normalize_dates_to_iso(hires: DataFrame) -> DataFrame:
    """Convert dates such as ``7/4/2021`` to ISO strings so reports include them. Unparseable values are unchanged."""
    normalized = coalesce(col("hire_time").cast("string"), "datetime")
    return (
        add_lenient_hire_time(hires)
        .withColumn("datetime", normalized)
        .select(*hires.columns)
    )


def filter_unparseable_dates(hires: DataFrame) -> DataFrame:
    """Return hires whose ``datetime`` is non-null but cannot be parsed."""
    return hires.filter(
        col("datetime").isNotNull() & hire_time(col("datetime")).isNull()
    )


def require_parseable_dates(hires: DataFrame) -> None:
    """Raise if any hire has an unparseable date, even if no report would include that hire."""
    if invalid_row := filter_unparseable_dates(hires).select("id", "datetime").first():
        raise UnreadableDateError(
            f"hire {invalid_row.id} has an unreadable hire date: {invalid_row.datetime}"
        )


def filter_dated_hires(hires: DataFrame) -> DataFrame:
    """Return hires with a valid date, adding ``hire_time``, ``hire_day``, ``hire_year`` and ``hire_quarter``."""
    day = col("hire_time").cast("date")
    date_columns = {
        "hire_day": day,
        "hire_year": F.year(day),
        "hire_quarter": F.quarter(day),
    }
    return (
        add_hire_time(hires)
        .filter(col("hire_time").isNotNull())
        .withColumns(date_columns)
    )


def apply_date_options(
    hires: DataFrame, strict: bool, normalize_dates: bool
) -> DataFrame:
    """Convert manually entered dates to ISO if ``normalize_dates``, then raise on unparseable dates if ``strict``."""
    if normalize_dates:
        hires = normalize_dates_to_iso(hires)
    if strict:
        require_parseable_dates(hires)
    return hires


def filter_by_hire_year(hires: DataFrame, year: int) -> DataFrame:
    """Return hires in the given calendar year, with the columns added by :func:`filter_dated_hires`."""
    return filter_dated_hires(
        hires.filter(contains_year(col("datetime"), year))
    ).filter(col("hire_year") == year)


def count_hires(
    hires: DataFrame, *keys: Column | str, name: str = "hires"
) -> DataFrame:
    """Count hires per key."""
    return hires.groupBy(*keys).agg(count("*").alias(name))


def quarter_indicators(weight: Column | int = 1) -> list[Column]:
    """Return columns ``q1`` to ``q4``: ``weight`` for the hire's quarter, else 0. A null quarter gives all zeros."""
    return [
        when(col("hire_quarter") == quarter, weight).otherwise(0).alias(f"q{quarter}")
        for quarter in QUARTERS
    ]


def quarter_sums() -> list[Column]:
    """Return a sum expression for each of ``q1`` to ``q4``."""
    return [F.sum(name).alias(name) for name in QUARTER_COLUMNS]


def count_by_quarter(
    hires: DataFrame, *keys: str, weight: Column | int = 1
) -> DataFrame:
    """Count dated hires per key, pivoted by quarter. Quarters without hires are 0."""
    return (
        hires.select(*keys, *quarter_indicators(weight))
        .groupBy(*keys)
        .agg(*quarter_sums())
    )


def filter_known_references(df: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Keep rows whose foreign keys all exist in their lookups, e.g. ``filter_known_references(df, job_id=jobs)``."""
    columns = df.columns
    for column, lookup in lookups.items():
        df = df.join(lookup.select(col("id").alias(column)), column)
    return df.select(*columns)


def flag_known_references(df: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Like :func:`filter_known_references`, but keep all rows and add a ``<column>_known`` flag for each lookup."""
    for column, lookup in lookups.items():
        ids = lookup.select(col("id").alias(column), lit(True).alias(f"{column}_known"))
        df = df.join(ids, column, "left").fillna({f"{column}_known": False})
    return df


def drop_reason(has_date_text: Column, has_hire_time: Column) -> Column:
    """Return the first of ``DROP_REASONS`` that excludes a hire from the quarterly report.

    Requires the flags added by :func:`flag_known_references`.
    """
    checks = (
        has_date_text,
        has_hire_time,
        col("department_id").isNotNull(),
        col("department_id_known"),
        col("job_id").isNotNull(),
        col("job_id_known"),
    )
    return coalesce(
        *(
            when(~check, reason)
            for check, reason in zip(checks, DROP_REASONS, strict=True)
        )
    )


def join_department(
    df: DataFrame, departments: DataFrame, name: str = "department"
) -> DataFrame:
    """Add the department name, dropping rows with a null or unmatched ``department_id``."""
    return df.join(
        departments.select("id", "name").toDF("department_id", name), "department_id"
    )


def join_job(df: DataFrame, jobs: DataFrame, name: str = "job") -> DataFrame:
    """Add the job title, dropping rows with a null or unmatched ``job_id``."""
    return df.join(jobs.select("id", "title").toDF("job_id", name), "job_id")


def join_labels(df: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add ``department`` and ``job``, keeping only rows that match both lookups."""
    return join_job(join_department(df, departments), jobs)


def mean_subquery(df: DataFrame, column: str) -> Column:
    """Return the overall mean of a column as a scalar subquery."""
    return df.agg(avg(column)).scalar()


def filter_above_mean(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is strictly greater than its overall mean."""
    return df.filter(col(column) > mean_subquery(df, column))
