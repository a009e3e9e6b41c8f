"""Hiring breakdowns by department and job. Each plan aggregates first, so lookup cardinality bounds all later steps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    desc,
    get,
    grouping_id,
    least,
    lit,
    row_number,
    sqrt,
)

from hireloom.operators.hires import (
    QUARTER_COLUMNS,
    count_by_quarter,
    count_hires,
    filter_dated_hires,
    filter_by_hire_year,
    filter_known_references,
    quarter_sums,
    join_department,
    join_job,
    join_labels,
)
from hireloom.operators.shaping import union_by_name
from hireloom.schema import REPORT_YEAR
from hireloom.sources.tables import StoredTables


def hiring_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Return the quarterly report for all years, with department and year subtotals and a grand total.

    ``grain`` (``job``, ``department``, ``year`` or ``all``) distinguishes subtotals from rows with null labels.
    """
    stored = StoredTables(spark, tables)
    counts = count_by_quarter(
        filter_dated_hires(stored.hires), "hire_year", "department_id", "job_id"
    )
    # A rollup of empty input has no grand total. A row of zeros guarantees one without affecting the sums.
    zero_row = spark.range(1, numPartitions=1).select(
        *(lit(0).alias(name) for name in QUARTER_COLUMNS)
    )
    grain = get(
        lit(["job", "department", "year", "all"]), bit_count(grouping_id())
    ).alias("grain")
    return (
        union_by_name([join_labels(counts, stored.departments, stored.jobs), zero_row])
        .rollup("hire_year", "department", "job")
        .agg(grain, *quarter_sums())
        .withColumn("total_hired", sum(map(col, QUARTER_COLUMNS)))
        .filter((col("total_hired") > 0) | (col("grain") == "all"))
        .select(
            "grain", "hire_year", "department", "job", *QUARTER_COLUMNS, "total_hired"
        )
    )


def jobs_above_department_mean(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each department's jobs whose hire count in ``year`` exceeds the department's mean hires per job."""
    stored = StoredTables(spark, tables)
    counts = count_hires(
        filter_by_hire_year(stored.hires, year),
        "department_id",
        "job_id",
        name="total_hired",
    )
    labelled = join_job(
        join_department(counts, stored.departments, "department_name"),
        stored.jobs,
        "job_title",
    )
    return (
        labelled.withColumn(
            "mean_hired", avg("total_hired").over(Window.partitionBy("department_id"))
        )
        .filter(col("total_hired") > col("mean_hired"))
        .select(
            "department_id",
            "job_id",
            "department_name",
            "job_title",
            "total_hired",
            "mean_hired",
        )
    )


def top_jobs_per_department(
    spark: SparkSession, tables: str, top: int = 3
) -> DataFrame:
    """Return the ``top`` jobs by hire count per department and year, with their share of that group's hires."""
    stored = StoredTables(spark, tables)
    counts = count_hires(
        filter_dated_hires(stored.hires), "hire_year", "department_id", "job_id"
    )
    labelled = join_job(
        filter_known_references(counts, department_id=stored.departments),
        stored.jobs,
        "job_title",
    )
    department_year_window = Window.partitionBy("hire_year", "department_id")
    ranked = labelled.select(
        "hire_year",
        "department_id",
        row_number()
        .over(department_year_window.orderBy(desc("hires"), "job_id"))
        .alias("job_rank"),
        "job_id",
        "job_title",
        "hires",
        (col("hires") / F.sum("hires").over(department_year_window)).alias(
            "hire_share"
        ),
    )
    return ranked.filter(col("job_rank") <= top)


def count_hires_by_department_and_job(stored: StoredTables) -> DataFrame:
    """Count hires, including undated ones, per known department and known job."""
    counts = count_hires(stored.hires, "department_id", "job_id")
    return filter_known_references(
        counts, department_id=stored.departments, job_id=stored.jobs
    )


def similar_departments(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the pairwise cosine similarity of departments from their hire counts per job.

    Similar departments compete for the same candidates. Pairs are built from aggregated counts rather than individual
    hires, so the cost after the first aggregation depends only on the size of the two lookup tables.
    """
    hire_count = col("hires").cast("double")
    l2_norm = sqrt(
        F.sum(hire_count * hire_count).over(Window.partitionBy("department_id"))
    )
    unit_vectors = count_hires_by_department_and_job(
        StoredTables(spark, tables)
    ).select("job_id", "department_id", (hire_count / l2_norm).alias("weight"))
    # The self-join fans out a small input, so set the partition count explicitly instead of relying on input size.
    unit_vectors = unit_vectors.repartition(
        spark.sparkContext.defaultParallelism, "job_id"
    )
    vectors_a, vectors_b = (
        unit_vectors.toDF("job_id", f"department_{side}", f"weight_{side}")
        for side in "ab"
    )
    cosine_similarity = least(F.sum(col("weight_a") * col("weight_b")), lit(1.0))
    return (
        vectors_a.join(vectors_b, "job_id")
        .filter(col("department_a") < col("department_b"))
        .groupBy("department_a", "department_b")
        .agg(count("*").alias("shared_jobs"), cosine_similarity.alias("similarity"))
    )
