"""Data quality checks on the stored tables: which hires the reports exclude, split or date differently, and why."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    lit,
    make_dt_interval,
    map_from_arrays,
    when,
)

from hireloom.functions.dates import (
    has_iso_format,
    is_in_year,
    quarter_index,
    zone_minutes,
)
from hireloom.functions.text import folded
from hireloom.operators.gaps import find_integer_gaps
from hireloom.operators.hires import (
    DROP_REASONS,
    count_hires,
    filter_dated_hires,
    drop_reason,
    flag_known_references,
    add_hire_time,
    filter_unparseable_dates,
)
from hireloom.operators.shaping import union_by_name, add_columns_without_pushdown
from hireloom.schema import LOOKUP_BY_FOREIGN_KEY, REPORT_YEAR
from hireloom.sources.tables import StoredTables

_REFERENCE_KEYS = ["column_name", "lookup_id"]


def _unpivot_references(hires: DataFrame) -> DataFrame:
    """Unpivot to one row per hire and non-null foreign key, so one scan and aggregation cover both lookup tables."""
    foreign_key_map = map_from_arrays(
        lit(list(LOOKUP_BY_FOREIGN_KEY)), array(*LOOKUP_BY_FOREIGN_KEY)
    )
    return hires.select("*", explode(foreign_key_map).alias(*_REFERENCE_KEYS)).filter(
        col("lookup_id").isNotNull()
    )


def _read_lookup_rows(stored: StoredTables) -> DataFrame:
    return union_by_name(
        stored.read(spec.name)
        .select(lit(foreign_key), "id", lit(spec.name), spec.label)
        .toDF(*_REFERENCE_KEYS, "table_name", "label")
        for foreign_key, spec in LOOKUP_BY_FOREIGN_KEY.items()
    )


def find_unparseable_hire_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Find hires whose date string would fail a strict report, classifying each as an invalid value or format."""
    hires = filter_unparseable_dates(StoredTables(spark, tables).hires)
    error_type = when(has_iso_format(col("datetime")), "impossible_value").otherwise(
        "wrong_layout"
    )
    return hires.select("id", "datetime", error_type.alias("problem"))


def orphan_references(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find referenced department and job ids missing from the lookup tables. Reports silently drop those hires."""
    stored = StoredTables(spark, tables)
    hires = add_columns_without_pushdown(
        stored.hires, {"in_year": is_in_year(col("datetime"), year)}
    )
    count_exprs = [
        count("*").alias("hires"),
        count_if("in_year").alias("hires_in_year"),
    ]
    references = (
        _unpivot_references(hires)
        .groupBy(*_REFERENCE_KEYS)
        .agg(*count_exprs, F.min("id").alias("first_hire_id"))
    )
    return references.join(
        _read_lookup_rows(stored), _REFERENCE_KEYS, "left_anti"
    ).withColumnRenamed("lookup_id", "missing_id")


def report_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile stored hires by year, counting each as included in both reports or under its first drop reason.

    Hires without a hire time are grouped under a null year. Those that only lack a known job still count towards the
    above-mean report.
    """
    stored = StoredTables(spark, tables)
    year = F.year("hire_time").alias("hire_year")
    has_text = col("datetime").isNotNull().alias("has_text")
    counts = count_hires(
        add_hire_time(stored.hires), year, has_text, "department_id", "job_id"
    )
    status = coalesce(
        drop_reason(col("has_text"), col("hire_year").isNotNull()),
        lit("in_both_reports"),
    )
    status_counts = [
        F.sum(when(col("fate") == name, col("hires")).otherwise(0)).alias(name)
        for name in (*DROP_REASONS, "in_both_reports")
    ]
    classified = flag_known_references(
        counts, department_id=stored.departments, job_id=stored.jobs
    ).withColumn("fate", status)
    return classified.groupBy("hire_year").agg(
        F.sum("hires").alias("hires"), *status_counts
    )


def find_missing_id_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps in the stored hire ids, which indicate batches or files that never loaded."""
    return find_integer_gaps(StoredTables(spark, tables).hires, "id")


def zone_sensitive_hires(spark: SparkSession, tables: str) -> DataFrame:
    """Find hires that would fall into another quarter if the reports applied the UTC offset in their date string."""
    hires = StoredTables(spark, tables).hires.filter(~col("datetime").endswith("Z"))
    with_offset = filter_dated_hires(hires).withColumn(
        "offset", zone_minutes(col("datetime"))
    )
    with_utc = with_offset.withColumn(
        "utc_time", col("hire_time") - make_dt_interval(mins=col("offset"))
    )
    affected = with_utc.filter(
        quarter_index(col("hire_time")) != quarter_index(col("utc_time"))
    )
    return affected.select(
        "id",
        "hire_time",
        "utc_time",
        (F.year("utc_time") != col("hire_year")).alias("year_changes"),
    )


def find_lookup_label_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Find departments and jobs whose labels differ only in case or whitespace, splitting hires across report rows.

    ``main_id`` is the suggested canonical variant: the one with the most hires, with ties broken by smallest id.
    """
    stored = StoredTables(spark, tables)
    normalized = (
        _read_lookup_rows(stored)
        .filter(col("label").isNotNull())
        .withColumn("folded_label", folded(col("label")))
    )
    label_counts = normalized.join(
        count_hires(_unpivot_references(stored.hires), *_REFERENCE_KEYS),
        _REFERENCE_KEYS,
        "left",
    ).fillna({"hires": 0})
    label_window = Window.partitionBy("table_name", "folded_label")
    canonical_id = first("lookup_id").over(
        label_window.orderBy(desc("hires"), "lookup_id")
    )
    return (
        label_counts.withColumns(
            {"variants": count("*").over(label_window), "main_id": canonical_id}
        )
        .filter(col("variants") > 1)
        .select(
            "table_name",
            col("lookup_id").alias("id"),
            "label",
            "folded_label",
            "hires",
            "main_id",
        )
    )


def idle_departments_and_jobs(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List departments and jobs with no hires in ``year``, with their nearest hire times before and after it."""
    stored = StoredTables(spark, tables)
    hire_year = col("hire_year")
    hire_time = col("hire_time")
    activity = (
        _unpivot_references(filter_dated_hires(stored.hires))
        .groupBy(*_REFERENCE_KEYS)
        .agg(
            F.max(when(hire_year == year, True)).alias("active"),
            F.max(when(hire_year < year, hire_time)).alias("last_hire_before"),
            F.min(when(hire_year > year, hire_time)).alias("first_hire_after"),
        )
    )
    inactive = (
        _read_lookup_rows(stored)
        .join(activity, _REFERENCE_KEYS, "left")
        .filter(col("active").isNull())
    )
    return inactive.select(
        "table_name",
        col("lookup_id").alias("id"),
        "label",
        "last_hire_before",
        "first_hire_after",
    )
