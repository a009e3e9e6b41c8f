"""Exact timestamp percentiles without sorting or collecting an entire group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, hour, lit, minute

from hireloom.scratch import checkpoint, stage


def exact_time_percentiles(
    df: DataFrame, keys: Sequence[str], time_column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the ``total`` row count and nearest-rank timestamp for each non-null key and ``percent``.

    The target rank is ceil(percent * total / 100). Daily counts locate the day that contains each rank. A second pass
    counts rows per distinct timestamp on those days only, narrowing to the second and then to the exact timestamp.
    A window partition therefore holds at most the days in a group, the seconds in a day or the microseconds in a second.
    """
    day = col(time_column).cast("date").alias("day")
    second = (
        hour(time_column) * 3600 + minute(time_column) * 60 + F.second(time_column)
    ).alias("second")

    day_counts = df.groupBy(*keys, day).agg(count("*").alias("rows"))
    day_buckets = day_counts.withColumn(
        "total", F.sum("rows").over(Window.partitionBy(*keys))
    )
    day_buckets = day_buckets.withColumn("percent", explode(lit(list(percentiles))))
    target_days = stage(
        _find_rank_buckets(
            day_buckets.withColumn("rank", expr("(percent * total + 99) div 100")),
            keys,
            "day",
        ),
        "days",
    )

    target_day_rows = df.select(*keys, time_column, day).join(
        target_days, [*keys, "day"], "left_semi"
    )
    time_counts = checkpoint(
        target_day_rows.groupBy(*keys, "day", second, time_column).agg(
            count("*").alias("rows")
        )
    )
    second_counts = time_counts.groupBy(*keys, "day", "second").agg(
        F.sum("rows").alias("rows")
    )
    target_seconds = _find_rank_buckets(
        second_counts.join(target_days, [*keys, "day"]), keys, "second"
    )
    return _find_rank_buckets(
        time_counts.join(target_seconds, [*keys, "day", "second"]), keys, time_column
    ).select(*keys, "total", "percent", time_column)


def _find_rank_buckets(
    buckets: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the bucket that contains each target ``rank``, and make the rank relative to that bucket."""
    preceding_count = F.sum("rows").over(
        Window.partitionBy(*keys, "percent").orderBy(order_by)
    ) - col("rows")
    ranked = buckets.withColumn("rank", col("rank") - preceding_count)
    return ranked.filter(col("rank").between(1, col("rows"))).drop("rows")
