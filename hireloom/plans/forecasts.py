"""Forecast a year's hiring from historical data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    explode,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hireloom.operators.hires import (
    QUARTERS,
    count_hires,
    filter_dated_hires,
    filter_known_references,
)
from hireloom.schema import REPORT_YEAR
from hireloom.scratch import checkpoint
from hireloom.sources.tables import StoredTables

# Prior strength: at this many historical hires, a department's trend and seasonality weigh as much as the company's.
GROWTH_PRIOR_HIRES = 60
SEASON_PRIOR_HIRES = 30
# A year is not downweighted for low volume if its company-wide hires reach this fraction of the peak year's.
FULL_YEAR_SHARE = 0.25


def forecast_quarterly_hires(
    spark: SparkSession, tables: str, year: int = REPORT_YEAR, yearly_decay: float = 0.8
) -> DataFrame:
    """Forecast each department's quarterly hires for a year, alongside the actual and previous-year counts.

    The yearly total is extrapolated from a linear trend over all earlier years and split by historical quarterly shares.
    Each year has ``yearly_decay`` times the weight of the next. Years with few company-wide hires are also downweighted,
    so that a few placeholder dates are not interpreted as decades without hiring.
    Estimates for small departments are noisy, so their slope and shares are shrunk towards the company-wide values.
    Data from ``year`` onwards is never used in the forecast.
    """
    stored = StoredTables(spark, tables)
    age = col("age")
    hires = (
        filter_dated_hires(stored.hires)
        .withColumn("age", year - col("hire_year"))
        .filter(age >= 0)
    )
    counts = filter_known_references(
        count_hires(hires, "department_id", "age", "hire_quarter"),
        department_id=stored.departments,
    )

    def sum_hires(condition: Column, weight: Column | int = 1) -> Column:
        return _exact_sum(when(condition, col("hires") * weight).otherwise(0))

    def sum_hires_by_quarter(condition: Column, weight: Column | int = 1) -> Column:
        return array(
            *(
                sum_hires(condition & (col("hire_quarter") == quarter), weight)
                for quarter in QUARTERS
            )
        )

    counts = checkpoint(counts)
    weight, is_historical = col("weight"), age > 0
    years = (
        counts.filter(is_historical).groupBy("age").agg(F.sum("hires").alias("in_year"))
    )
    volume_factor = least(
        col("in_year") / years.agg(F.max("in_year")).scalar() / FULL_YEAR_SHARE,
        lit(1.0),
    )
    years = years.select(
        "age", (F.pow(lit(yearly_decay), age - 1) * volume_factor**2).alias("weight")
    )
    moments = struct(
        *(_exact_sum(weight * age**power).alias(f"power_{power}") for power in range(3))
    )
    history_stats = struct(
        sum_hires(is_historical, weight).alias("hires"),
        sum_hires(is_historical, weight * age).alias("summed_age"),
        sum_hires_by_quarter(is_historical, weight).alias("seasons"),
    )
    counts = counts.join(years, "age", "left")
    department_quarters = (
        counts.groupBy("department_id")
        .agg(
            history_stats.alias("own"),
            F.max(age).alias("oldest"),
            sum_hires_by_quarter(age == 0).alias("actual"),
            sum_hires_by_quarter(age == 1).alias("previous"),
        )
        .filter(col("oldest") > 0)
        .withColumn("company", counts.agg(history_stats).scalar())
        .withColumn("years", years.agg(moments).scalar())
        .withColumn("hire_quarter", explode(lit(list(QUARTERS))))
    )
    quarter = col("hire_quarter")
    return department_quarters.select(
        "department_id",
        quarter,
        element_at("actual", quarter).cast("bigint").alias("actual_hires"),
        element_at("previous", quarter).cast("bigint").alias("previous_year_hires"),
        _forecast(col("own"), col("company"), col("years"), quarter).alias(
            "forecast_hires"
        ),
    )


def _exact_sum(values: Column) -> Column:
    """Sum as decimals so that the result is independent of row order and forecasts are reproducible."""
    return F.sum(values.cast("decimal(38,20)")).cast("double")


def _forecast(
    department: Column, company: Column, moments: Column, quarter: Column
) -> Column:
    def smoothed_mean(
        department_sum: Column, company_sum: Column, prior_hires: int
    ) -> Column:
        return (
            department_sum + prior_hires * try_divide(company_sum, company["hires"])
        ) / (department["hires"] + prior_hires)

    mean_age, mean_squared_age = (
        try_divide(moments[f"power_{power}"], moments["power_0"]) for power in (1, 2)
    )
    hire_weighted_age = smoothed_mean(
        department["summed_age"], company["summed_age"], GROWTH_PRIOR_HIRES
    )
    seasonal_share = smoothed_mean(
        department["seasons"][quarter - 1],
        company["seasons"][quarter - 1],
        SEASON_PRIOR_HIRES,
    )
    # Weighted least-squares fit of the yearly totals, evaluated at age 0 and divided by the mean yearly total.
    growth = 1 + zeroifnull(
        try_divide(
            mean_age * (mean_age - hire_weighted_age),
            F.round(mean_squared_age - mean_age**2, 9),
        )
    )
    return greatest(
        try_divide(department["hires"], moments["power_0"]) * growth * seasonal_share,
        lit(0.0),
    )
