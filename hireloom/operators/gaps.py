"""Gap detection for sets of 64-bit integers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lead,
    lit,
    shiftright,
    try_add,
    try_subtract,
    when,
)

from hireloom.operators.shaping import union_by_name

_BLOCK_SHIFTS = (16, 32, 48, 63)


def find_integer_gaps(df: DataFrame, column: str) -> DataFrame:
    """Return the maximal ranges of missing integers between a column's min and max. Values must be distinct.

    Adjacent values are compared within blocks of 2^16 integers. Each block is then reduced to its min and max and
    compared within a block 2^16 times as wide, and so on. This caps window partitions at 65,536 rows and avoids a
    global sort.
    """
    ranges = df.select(col(column).alias("low"), col(column).alias("high"))
    adjacent_pairs = []
    for shift in _BLOCK_SHIFTS:
        blocks = ranges.withColumn("block", shiftright("low", shift))
        next_low = lead("low").over(Window.partitionBy("block").orderBy("low"))
        adjacent_pairs.append(
            blocks.select(col("high").alias("below"), next_low.alias("above"))
        )
        ranges = blocks.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )

    # At most two ranges remain: one for negative values and one for non-negative values.
    max_negative = F.max(when(col("high") < 0, col("high"))).alias("below")
    min_non_negative = F.min(when(col("low") >= 0, col("low"))).alias("above")
    adjacent_pairs.append(ranges.agg(max_negative, min_non_negative))

    start = try_add("below", lit(1))
    end = col("above") - 1
    size = try_add(try_subtract(end, start), lit(1))
    gaps = union_by_name(adjacent_pairs).filter(start <= end)
    return gaps.select(
        start.alias("gap_start"), end.alias("gap_end"), size.alias("missing_count")
    )
