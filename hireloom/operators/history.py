"""Version histories for Type 2 slowly changing dimensions (SCD2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from hireloom.operators.shaping import union_by_name
from hireloom.operators.skew import get_last_per_key
from hireloom.scratch import checkpoint


def build_short_version_history(
    df: DataFrame, key: str, order_by: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Collapse each key's rows into versions with ``version_no``, ``valid_from`` and ``valid_to``.

    A row starts a version if it is the first for its key or its ``tracked_columns`` differ from the previous row.
    The first ``order_by`` column is the effective time; nulls sort first. All rows for a key go to a single task.
    """
    time_column = order_by[0]
    tracked_values = struct(*tracked_columns)
    window = Window.partitionBy(key).orderBy(*order_by)
    changes = df.withColumn(
        "_same", tracked_values.eqNullSafe(lag(tracked_values).over(window))
    ).filter(~col("_same"))
    return changes.select(
        key,
        row_number().over(window).cast("bigint").alias("version_no"),
        *tracked_columns,
        col(time_column).alias("valid_from"),
        lead(time_column).over(window).alias("valid_to"),
    )


def build_version_history(
    df: DataFrame, key: str, order_by: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Like :func:`build_short_version_history`, but for keys with any number of rows.

    Rows are range-partitioned by ``key`` and ``order_by``, which spreads a hot key across partitions, and windows run
    within each partition. Only a few boundary rows per partition are exchanged.
    """
    time_column = order_by[0]
    partitioned = checkpoint(df.repartitionByRange(key, *order_by)).withColumn(
        "_range", spark_partition_id()
    )
    partition_window = Window.partitionBy(key, "_range").orderBy(*order_by)

    # Copy each partition's last row into the next partition to detect changes across the boundary.
    boundary_rows = get_last_per_key(partitioned, ["_range"], [key, *order_by])
    boundary_rows = boundary_rows.withColumns(
        {"_range": col("_range") + 1, "_carried": lit(True)}
    )
    tracked_values = struct(*tracked_columns)
    compared = union_by_name([partitioned, boundary_rows]).withColumn(
        "_same", tracked_values.eqNullSafe(lag(tracked_values).over(partition_window))
    )
    changes = compared.filter(col("_carried").isNull() & ~col("_same"))

    key_window = Window.partitionBy(key).orderBy("_range")
    partition_offsets = (
        changes.join(broadcast(boundary_rows.select(key)), key, "left_semi")
        .groupBy(key, "_range")
        .agg(count("*").alias("versions"), F.min(time_column).alias("first_time"))
        .select(
            key,
            "_range",
            (F.sum("versions").over(key_window) - col("versions")).alias(
                "_versions_before"
            ),
            lead("first_time").over(key_window).alias("_next_time"),
        )
    )
    return changes.join(broadcast(partition_offsets), [key, "_range"], "left").select(
        key,
        (
            coalesce("_versions_before", lit(0)) + row_number().over(partition_window)
        ).alias("version_no"),
        *tracked_columns,
        col(time_column).alias("valid_from"),
        coalesce(lead(time_column).over(partition_window), "_next_time").alias(
            "valid_to"
        ),
    )
