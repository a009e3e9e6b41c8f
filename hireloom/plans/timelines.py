"""Time series analysis of hiring.

Hires are aggregated per department and day, month or quarter before any window function runs. Window partition size
is therefore bounded by the number of calendar periods, regardless of how many people a department hired.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    dayofyear,
    lag,
    lit,
    make_date,
    month,
    row_number,
    sqrt,
    try_divide,
    unix_date,
    when,
    year,
)

from hireloom.functions.dates import quarter_index, year_and_quarter
from hireloom.operators.hires import (
    count_hires,
    filter_dated_hires,
    filter_known_references,
)
from hireloom.operators.quantiles import exact_time_percentiles
from hireloom.sources.tables import StoredTables

MILESTONE_PERCENTS = (25, 50, 90)

# Sums of squared counts overflow 64 bits long before the counts do, and double rounding errors could make a zero
# variance non-zero.
_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def _count_by_department_and_period(
    stored: StoredTables, *group_columns: Column | str, name: str = "hires"
) -> DataFrame:
    counts = count_hires(
        filter_dated_hires(stored.hires), "department_id", *group_columns, name=name
    )
    return filter_known_references(counts, department_id=stored.departments)


def _hire_quarter_index() -> Column:
    return quarter_index(col("hire_day")).alias("quarter")


def above_mean_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find the departments that hired above the mean in each quarter, and for how many consecutive quarters."""
    counts = _count_by_department_and_period(
        StoredTables(spark, tables), _hire_quarter_index(), name="total_hired"
    )
    with_mean = counts.withColumn(
        "mean_hired", avg("total_hired").over(Window.partitionBy("quarter"))
    )
    above_mean = with_mean.filter(col("total_hired") > col("mean_hired"))

    # Gaps and islands: the quarter index minus the row number is constant within a streak.
    streak_id = col("quarter") - row_number().over(
        Window.partitionBy("department_id").orderBy("quarter")
    )
    streak_length = row_number().over(
        Window.partitionBy("department_id", "streak_id").orderBy("quarter")
    )
    return above_mean.withColumn("streak_id", streak_id).select(
        "department_id",
        *year_and_quarter(col("quarter")),
        "total_hired",
        "mean_hired",
        streak_length.alias("streak"),
    )


def quarterly_hiring_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each department's quarterly hires with the previous quarter and with the same quarter a year earlier."""

    def lag_hires(quarters: int) -> Column:
        lag_window = (
            Window.partitionBy("department_id")
            .orderBy("quarter")
            .rangeBetween(-quarters, -quarters)
        )
        return coalesce(F.sum("hires").over(lag_window), lit(0))

    with_lags = _count_by_department_and_period(
        StoredTables(spark, tables), _hire_quarter_index()
    ).select(
        "department_id",
        *year_and_quarter(col("quarter")),
        "hires",
        lag_hires(1).alias("previous_quarter_hires"),
        lag_hires(4).alias("previous_year_hires"),
    )
    prior_year_hires = col("previous_year_hires")
    return with_lags.withColumn(
        "yearly_growth", try_divide(col("hires") - prior_year_hires, prior_year_hires)
    )


def daily_running_hires(spark: SparkSession, tables: str) -> DataFrame:
    """Count each department's daily hires, with year-to-date and trailing 28-day totals."""
    epoch_day = unix_date("hire_day")
    trailing_window = (
        Window.partitionBy("department_id").orderBy(epoch_day).rangeBetween(-27, 0)
    )
    ytd_window = Window.partitionBy("department_id", year("hire_day")).orderBy(
        "hire_day"
    )
    return (
        _count_by_department_and_period(StoredTables(spark, tables), "hire_day")
        .withColumn("trailing_28_days", F.sum("hires").over(trailing_window))
        .withColumn("year_to_date", F.sum("hires").over(ytd_window))
        .select(
            "department_id", "hire_day", "hires", "year_to_date", "trailing_28_days"
        )
    )


def hiring_spike_days(
    spark: SparkSession, tables: str, min_hires: int = 3, deviations: float = 4.0
) -> DataFrame:
    """Detect spikes in each department's daily hires, which suggest mass hiring or incorrectly dated uploads.

    The z-score uses the mean and population standard deviation over all days of that year, including days with no
    hires. Those days are accounted for by the number of days in the year and are never materialized as rows.
    """
    year_window = Window.partitionBy("department_id", year("hire_day"))
    num_days = dayofyear(make_date(year("hire_day"), lit(12), lit(31)))
    hires = col("hires").cast(_EXACT_DECIMAL_TYPE)
    total = F.sum(hires).over(year_window)
    sum_squares = F.sum(hires * hires).over(year_window)
    z_score = try_divide(
        (num_days * hires - total).cast("double"),
        sqrt(num_days * sum_squares - total * total),
    )
    scored = _count_by_department_and_period(
        StoredTables(spark, tables), "hire_day"
    ).withColumns({"daily_mean": total.cast("double") / num_days, "z_score": z_score})
    return scored.filter((col("hires") >= min_hires) & (col("z_score") > deviations))


def hiring_waves(spark: SparkSession, tables: str, pause_days: int = 14) -> DataFrame:
    """Sessionize hires per department and job into waves separated by gaps of more than ``pause_days``."""
    stored = StoredTables(spark, tables)
    group_keys = ["department_id", "job_id"]
    daily_counts = filter_known_references(
        _count_by_department_and_period(stored, "job_id", "hire_day"),
        job_id=stored.jobs,
    )
    window = Window.partitionBy(*group_keys).orderBy("hire_day")
    is_same_wave = datediff("hire_day", lag("hire_day").over(window)) <= pause_days
    return (
        daily_counts.withColumn(
            "wave_start", when(is_same_wave, None).otherwise(col("hire_day"))
        )
        .withColumn("first_day", F.max("wave_start").over(window))
        .groupBy(*group_keys, "first_day")
        .agg(F.max("hire_day").alias("last_day"), F.sum("hires").alias("hires"))
    )


def compute_hiring_milestones(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact 25th, 50th and 90th percentiles of hire time per department and year."""
    stored = StoredTables(spark, tables)
    group_keys = ["department_id", "hire_year"]
    hires = filter_known_references(
        filter_dated_hires(stored.hires), department_id=stored.departments
    )
    percentile_exprs = [
        F.max(when(col("percent") == percent, col("hire_time"))).alias(
            f"p{percent}_time"
        )
        for percent in MILESTONE_PERCENTS
    ]
    percentiles = exact_time_percentiles(
        hires, group_keys, "hire_time", MILESTONE_PERCENTS
    )
    return percentiles.groupBy(*group_keys).agg(
        F.max("total").alias("hires"), *percentile_exprs
    )


def department_hiring_trend(
    spark: SparkSession,
    tables: str,
    first_month: date = date(2017, 1, 1),
    months: int = 60,
) -> DataFrame:
    """Fit a least-squares line to each department's monthly hires to show whether hiring is rising or falling.

    Months are indexed from 0. The closed-form solution treats months with no hires as 0 without materializing rows.
    """
    if months < 2:
        raise ValueError("a trend needs at least two months")
    month_index = (
        (col("hire_year") - first_month.year) * 12
        + month("hire_day")
        - first_month.month
    )
    counts = _count_by_department_and_period(
        StoredTables(spark, tables), month_index.alias("month")
    )
    x = col("month")
    y = col("hires").cast(_EXACT_DECIMAL_TYPE)

    # Sums of squares and cross products about the mean, each scaled by the number of months.
    ss_xx = months * months * (months * months - 1) / 12
    ss_yy = (months * F.sum(y * y) - F.sum(y) * F.sum(y)).cast("double")
    ss_xy = (months * F.sum(x * y) - months * (months - 1) // 2 * F.sum(y)).cast(
        "double"
    )
    slope = ss_xy / ss_xx
    return (
        counts.filter(x.between(0, months - 1))
        .groupBy("department_id")
        .agg(
            F.sum("hires").alias("hires"),
            slope.alias("slope"),
            (F.sum("hires") / months - slope * (months - 1) / 2).alias("intercept"),
            try_divide(slope * ss_xy, ss_yy).alias("r_squared"),
        )
    )
